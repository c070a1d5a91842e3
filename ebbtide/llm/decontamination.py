"""Search for benchmark questions in documents, also with other numbers, names or units.

Numbers, names and units become typed placeholders. Windows of the resulting template are hashed and joined with
those of the benchmark. A document that holds most windows of an item leaks it, if the placeholders' values agree:
each value of the item must stand for one value in the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A placeholder begins with OPEN and its type (a name, n number, u unit), holds the value, and ends with CLOSE.
OPEN, CLOSE = "\x01", "\x02"
# Words that often begin a sentence or a task and are no names.
OPENERS = """A After All An And Are As At Before But By Can Did Do Does Each Find For From Give Given Has Have He Her His How I If In
Is It Its Let My No Not Of On One Or Our She Should So Some That The Their Then There These They This Those To Was We Were What When
Where Which While Who Whom Whose Why Will With Would You Your
Add Answer Calculate Choose Complete Compute Count Describe Explain List Name Please Read Show Solve Sort Suppose Use Write
Aber Als Am Auf Aus Bei Das Dem Den Der Des Die Dies Diese Dieser Du Ein Eine Einem Einen Einer Er Es Für Hat Ich Ihr Ihre Im Ist
Kann Man Mit Nach Sein Seine Sie Sind Und Von Wann Warum Was Welche Welcher Welches Wem Wen Wenn Wer Wie Wieso Wir Wo Zu Zum Zur
Berechne Bestimme Erkläre Nenne Schreibe
Au Aux Avec Ce Ces Cette Combien Comment Dans De Du Elle Elles En Est Et Il Ils Je Le Les Mais Nous On Ou Où Par Pour Pourquoi Quand
Que Quel Quelle Quelles Quels Qui Quoi Sa Si Son Sur Un Une Vous
Calculez Donnez Expliquez Trouvez
Al Como Cómo Con Cuando Cuándo Cuál Cuáles Cuánto Cuánta Cuántos Cuántas Del Donde Dónde El Ella Ellos Es Esta Este Esto La Las Lo
Los Para Pero Por Qué Quién Se Sin Su Sus Una Unos Y
Calcula Escribe Explica Nombra""".split()
# Any other capitalised word, wherever it stands: the same word is read alike in a benchmark and in a document.
NAME = (r"[A-ZÀ-ÖØ-Þ](?<![\p{L}\p{N}].)[a-zß-öø-ÿ]++"
        rf"(?<!(?<![\p{{L}}\p{{N}}])(?:{'|'.join(sorted(set(OPENERS)))})(?!\p{{L}}))")
# Commas and points inside a number, and between the numbers of a list: 1,200 and 2.5 and "17, 4, 23" are one value each.
INSIDE_NUMBER = r"[.,](?<=[0-9].)(?:(?<=,) )?(?=[0-9])"
BETWEEN = r"[\s.,;:!?\"'()\[\]{}<>|*#$%&]+"
WINDOW = 5
# Units of measure and money that may follow a number: signs, English, French and Spanish. German ones are read as names.
UNITS = ["mm", "cm", "m", "km", "g", "kg", "mg", "t", "ml", "l", "s", "min", "h", "inch", "inches", "ft", "feet", "mile",
         "miles", "lb", "lbs", "oz", "meters", "metres", "grams", "liters", "litres", "seconds", "minutes", "hours",
         "days", "weeks", "months", "years", "dollars", "euros", "cents", "percent",
         "mètres", "grammes", "litres", "secondes", "heures", "jours", "semaines", "mois", "ans",
         "metros", "gramos", "litros", "segundos", "minutos", "horas", "días", "semanas", "meses", "años", "dólares"]
BROADCAST_WINDOWS = 500_000  # the most benchmark windows (some 50 bytes each) that are sent to every executor


def template(texts: DataFrame, key: str) -> DataFrame:
    """(key, text) with each text in lower case without punctuation, one space between words, and placeholders for numbers,
    names and units."""
    named = F.regexp_replace(F.regexp_replace("text", INSIDE_NUMBER, "_"), NAME, f"{OPEN}a$0{CLOSE}")
    plain = texts.select(key, F.btrim(F.lower(F.regexp_replace(named, BETWEEN, " "))).alias("text"))
    numbers = F.regexp_replace("text", "[0-9]+(?:_[0-9]+)*", f"{OPEN}n$0{CLOSE}")
    units = F.regexp_replace(numbers, rf"{CLOSE}( ?)({'|'.join(UNITS)})(?![\p{{L}}{OPEN}])", f"{CLOSE}$1{OPEN}u$2{CLOSE}")
    return plain.select(key, F.when(F.col("text").rlike("[0-9]"), units).otherwise(F.col("text")).alias("text"))


def _windows(texts: DataFrame, key: str, least: int = WINDOW) -> DataFrame:
    """(key, words, place, exact, alike): for every five words of a text, their hash, and that without the placeholders' values.

    ``words`` has all words of the text's template, with the values. A shorter text is one window. With a smaller ``least``,
    windows at the end of a text have fewer words too.
    """
    types = F.regexp_replace("text", f"{OPEN}(.)[^{CLOSE}]*{CLOSE}", f"{OPEN}$1")
    plain = F.regexp_replace("text", f"{OPEN}.|{CLOSE}", "")
    marked = F.contains("text", F.lit(OPEN))
    rows = template(texts, key).select(
        key, F.split("text", " ").alias("words"), F.when(marked, F.split(plain, " ")).alias("plain"),
        F.when(marked, F.split(types, " ")).alias("types"))
    rows = rows.select(key, "words", F.coalesce("plain", "words").alias("plain"), "types")
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - least, F.lit(0)))).alias("place"))
    return rows.select(key, "words", "place", _hash("plain").alias("exact"), F.when(F.col("types").isNotNull(), _hash("types")).alias("alike"),
                       "plain")


def _hash(words: str, count: int = WINDOW) -> Column:
    """The hash of up to ``count`` words from the place on; what is beyond the end does not change it."""
    return F.xxhash64(*(F.get(words, F.col("place") + i) for i in range(count)))


def _window_words() -> Column:
    return F.array_join(F.slice("words", F.col("place") + 1, WINDOW), " ")


def _slots(words: str) -> Column:
    """The values in a window's placeholders, in order."""
    return F.regexp_extract_all(words, F.lit(f"{OPEN}.([^{CLOSE}]*){CLOSE}"), 1)


def _benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """One row for each different window of an item: item_id, exact, item_words, alike, length, its first place, varies, windows, varying.

    ``varies`` tells whether the window may have other values: it has five words and at most two placeholders, and so have at least
    half of the item's ``windows``. Fewer say too little about the item. ``varying`` counts them.
    """
    items = _windows(benchmark.where(F.col("item_id").isNotNull()), "item_id")
    items = items.select("item_id", "exact", "alike", _window_words().alias("item_words"), F.size("words").alias("length"),
                         F.col("place").alias("item_place"))
    items = items.where("item_words != ''").groupBy("item_id", "exact").agg(F.min(F.struct("item_place", "item_words", "alike", "length")).alias("first"))
    varies = (F.col("first.length") >= WINDOW) & (F.size(_slots("first.item_words")) <= 2)
    items = items.select("item_id", "exact", "first.*", varies.alias("varies"))
    sizes = items.groupBy("item_id").agg(F.count("*").alias("windows"), F.count_if("varies").alias("varying"))
    return items.join(sizes, "item_id").withColumn("varies", F.col("varies") & (2 * F.col("varying") >= F.col("windows")))


def _copies(start: Column, length: Column) -> Column:
    """The groups of matches that are looked at together, by where in the document the item would start.

    One has exactly this start, two have starts up to half an item apart (for copies with words added or left out), and one has all
    matches of the document.
    """
    near = F.greatest(F.floor(length / 2), F.lit(1))
    group = lambda kind, at: F.struct(F.lit(kind).alias("kind"), at.cast("long").alias("at"))
    return F.array(group(0, F.lit(0)), group(1, start), group(2, F.floor(start / near)), group(3, F.floor(start / near + 0.5)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8,
               broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """One row per leak: doc_id, item_id, coverage, exact_coverage and changed_slots.

    docs has doc_id and text, benchmark item_id and text. An item of fewer than five words is one window. ``coverage`` is
    the least share of an item's different windows that a document must hold, either word by word (exact_coverage) or, among
    those of at most two placeholders, also with other values. A leak with other values must have one value for each of the
    item's, changed or not; another copy in the same document may have others. An item that is mostly placeholders is only
    found word by word. Texts without words, null texts and null ids are in no leak.

    A benchmark of up to ``broadcast_windows`` windows is sent to every executor; with a larger one, the hashes of the
    documents' windows are shuffled.
    """
    items = _benchmark_windows(benchmark)
    keys = F.array("exact", F.when(F.col("varies") & (F.col("alike") != F.col("exact")), F.col("alike")))
    known = (items.select("*", F.explode(keys).alias("window")).where("window is not null")
             .select("item_id", F.col("exact").alias("item_window"), "item_words", "item_place", "length", "varies", "windows",
                     "varying", "window"))
    lengths = [row["length"] for row in items.where(F.col("length") < WINDOW).select("length").distinct().collect()]
    small = known.limit(broadcast_windows + 1).count() <= broadcast_windows
    held = _windows(docs.where(F.col("doc_id").isNotNull()), "doc_id", min([WINDOW, *lengths]))
    keys = F.array("exact", F.when(F.col("alike") != F.col("exact"), F.col("alike")),
                   *(F.when(F.size("words") >= F.col("place") + n, _hash("plain", n)) for n in lengths))
    held = held.select("doc_id", "words", "place", F.explode(F.array_distinct(keys) if lengths else keys).alias("window"))
    held = held.where("window is not null")
    # Only windows with placeholders need their words, and before a shuffle no row may carry more than its own window.
    words = F.when(F.contains(_window_words(), F.lit(OPEN)), _window_words())
    if small:
        found = held.join(F.broadcast(known), "window").withColumn("words", words)
    else:
        found = held.withColumn("words", words).join(known, "window")
    found = (found.withColumn("same", F.col("window") == F.col("item_window"))
             .withColumn("copy", F.explode(_copies(F.col("place") - F.col("item_place"), F.col("length")))))
    # A window that a copy repeats counts once, with the item's own values if any occurrence has them.
    held = (found.groupBy("doc_id", "item_id", "copy", "item_window")
            .agg(F.max("windows").alias("windows"), F.max("varying").alias("varying"), F.max("varies").alias("varies"),
                 F.max("same").alias("same"), F.min("words").alias("words"), F.max("item_words").alias("item_words"))
            .withColumn("words", F.when(F.col("same"), F.col("item_words")).otherwise(F.col("words"))))
    pairs = F.when(F.col("varies"), F.arrays_zip(_slots("item_words").alias("a"), _slots("words").alias("b")))
    totals = held.groupBy("doc_id", "item_id", "copy").agg(
        F.coalesce(F.count_if("varies") / F.nullif(F.max("varying"), F.lit(0)), F.lit(0.0)).alias("alike"),
        (F.count_if("same") / F.max("windows")).alias("exact_coverage"),
        F.array_distinct(F.flatten(F.collect_set(pairs))).alias("values"))
    one_way = F.size("values") == F.size(F.array_distinct(F.transform("values", lambda pair: pair["a"])))
    leaks = (F.col("exact_coverage") >= coverage) | (F.col("alike") >= coverage) & one_way
    changed = F.size(F.filter("values", lambda pair: pair["a"] != pair["b"])).cast("long")
    best = F.max(F.struct("exact_coverage", F.greatest("alike", "exact_coverage").alias("coverage"),
                          (-changed).alias("unchanged"))).alias("best")
    return (totals.where(leaks).groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.coverage", "best.exact_coverage", (-F.col("best.unchanged")).alias("changed_slots")))
