"""Finding benchmark passages in documents by winnowing.

A window is a run of ``WINDOW`` words of a benchmark item, or the whole of a shorter
item. Each window is named by the least hash among the shorter word runs inside it, so
equal windows have equal names wherever they stand, and neighbouring windows mostly
share one. Only these names are kept, one per stretch of windows, and joined. Stretches
whose name an item has are extended: their windows are compared word by word.

Everything runs as DataFrame functions; no text is shuffled unless more documents hold
benchmark names than may be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.words import LOWER, UPPER
from postlens.operators.joins import broadcast_if_small
from postlens.plans.workspace import materialise

WINDOW = 10
# ASCII characters between words: all but digits and letters.
BETWEEN_WORDS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
MAX_DOCUMENTS = 200_000  # of documents with shared names that may be broadcast to find their texts


def words(text: str) -> Column:
    """The words of a text, A-Z in lower case; NULL has none."""
    spaced = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER + BETWEEN_WORDS, LOWER + " " * len(BETWEEN_WORDS))
    return F.array_remove(F.split(spaced, " "), "")


def _stretches(rows: DataFrame, sizes: list[int]) -> DataFrame:
    """Add ``stretches`` to rows with ``words``: per window size, each run of windows
    with one name as (``size``, ``first``, ``last``, ``name``), windows counted from 0.

    Inside a lambda an array is only named where it is also what the lambda runs over.
    Named once, its expression would be moved into the lambda and computed per element.
    """
    rows = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    columns = []
    for size in sizes:
        gram = (size + 1) // 2
        grams, names, cuts = (f"{x}{size}" for x in ("grams", "names", "cuts"))
        rows = rows.withColumn(grams, F.transform("hashes", lambda h, i: F.xxhash64(h, *[F.get("hashes", i + k) for k in range(1, gram)])))
        reach, within = 1, size - gram + 1
        while reach < within:  # each step's minima cover up to three of the step before
            steps = sorted({min(reach, within - reach), min(2 * reach, within - reach)})
            step = f"{grams}_{reach}"
            rows = rows.withColumnRenamed(grams, step)
            rows = rows.withColumn(grams, F.transform(step, lambda g, i: F.least(g, *[F.get(step, i + k) for k in steps])))
            reach = min(3 * reach, within)
        rows = rows.withColumn(names, F.slice(grams, 1, F.greatest(F.lit(0), F.size("hashes") - size + 1)))
        first = F.transform(names, lambda m, i: F.when((i == 0) | (m != F.get(names, i - 1)), F.struct(i.alias("first"), m.alias("name"))))
        rows = rows.withColumn(cuts, F.array_compact(first))
        last = lambda i: F.coalesce(F.get(cuts, i + 1)["first"], F.size(names)) - 1
        columns.append(F.transform(cuts, lambda c, i: F.struct(F.lit(size).alias("size"), c["first"].alias("first"), last(i).alias("last"), c["name"].alias("name"))))
    return rows.withColumn("stretches", F.concat(*columns))


def _window_texts(stretches: Column) -> Column:
    """Every window in ``stretches`` of a row's ``words`` as (``first``, ``end``, ``window``)."""
    one = lambda s: F.transform(
        F.sequence(s["first"], s["last"]),
        lambda j: F.struct(j.alias("first"), (j + s["size"]).alias("end"), F.array_join(F.slice("words", j + 1, s["size"]), " ").alias("window")),
    )
    return F.flatten(F.transform(stretches, one))


def find_benchmark_text(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """``id``, ``n_words``, ``n_hit`` and ``items`` for every row of ``docs``.

    A word of a document is hit if it lies in a run of words that is a window of an
    item. ``items`` lists the ids of items with such a window as text, sorted, each
    once. NULL texts have no words. Items without words match nothing; items with a
    NULL id hit words but are not listed; rows that repeat an item's id add to its
    windows. Documents with a NULL id are compared with nothing, and rows that repeat a
    document's id must repeat its text. Other columns play no part.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    listed = items.select(F.col(item_id_col).cast("string").alias("item"), words(item_text_col).alias("words")).where(F.size("words") > 0)
    listed = materialise(listed, "items")
    sizes = sorted(r[0] for r in listed.select(F.least(F.size("words"), F.lit(window))).distinct().collect()) or [window]
    own = F.filter("stretches", lambda s: s["size"] == F.least(F.size("words"), F.lit(window)))
    listed = materialise(_stretches(listed, sizes).select("item", "words", own.alias("stretches")), "item-stretches")
    names = listed.select(F.explode("stretches").alias("s")).select("s.size", "s.name").distinct().withColumn("known", F.lit(True))

    # Each document also has a row of size 0 that carries its number of words past the join.
    own_row = F.struct(F.lit(0).alias("size"), F.size("words").alias("first"), F.lit(0).alias("last"), F.xxhash64("id").alias("name"))
    split = _stretches(texts.select("id", words("text").alias("words")), sizes)
    found = split.select("id", F.explode(F.concat(F.array(own_row), "stretches")).alias("s")).select("id", "s.*")
    found = found.join(broadcast_if_small(names), on=["size", "name"], how="left").where("size = 0 OR known")
    found = materialise(found.select("id", "size", "first", "last"), "shared-names")

    shared = found.where("size > 0 AND id IS NOT NULL").groupBy("id").agg(F.collect_set(F.struct("size", "first", "last")).alias("stretches"))
    shared = texts.join(broadcast_if_small(materialise(shared, "shared-documents"), MAX_DOCUMENTS), on="id")
    shared = shared.select("id", words("text").alias("words"), "stretches").select("id", F.explode(_window_texts(F.col("stretches"))).alias("w")).select("id", "w.*")
    windows = listed.select("item", F.explode(_window_texts(F.col("stretches"))["window"]).alias("window"))
    windows = materialise(windows.groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items")), "windows")
    hits = shared.join(broadcast_if_small(windows, 1_000_000), on="window").groupBy("id").agg(
        F.sort_array(F.collect_set(F.struct("first", "end"))).alias("spans"), F.collect_set("items").alias("items")
    )
    add = lambda total, s: F.struct(F.greatest(total["reach"], s["end"]).alias("reach"), (total["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(total["reach"], s["first"]))).alias("n"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("reach"), F.lit(0).alias("n")), add)["n"]
    hits = hits.select("id", covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    return found.where("size = 0").select("id", F.col("first").cast("bigint").alias("n_words")).join(hits, on="id", how="left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
