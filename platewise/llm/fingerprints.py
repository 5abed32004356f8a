"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range.

Which hashes are kept depends on the hash alone, never on the document, so the
fingerprint of two texts together is the union of theirs, and how much of a
short text lies inside a very long one can be read off their fingerprints.
Built from SQL functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FRACTION = 8
BUCKET_ROWS = 5_000


def add_sketch(df: DataFrame, text: Column, name: str, fraction: int = FRACTION) -> DataFrame:
    """Adds column ``name``: the sorted distinct hashes of five-word shingles in the lowest 1/``fraction`` of the range.

    Where none is that low the smallest one is kept, so every text with words has
    a fingerprint. A text of fewer than five words is one shingle; a text without
    words is represented by the hash of its characters.
    """
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}_]+"), "")
    df = df.withColumn("__words", F.transform(words, lambda w: F.xxhash64(w)))
    at = F.col("__words")
    runs = F.transform(F.sequence(F.lit(0), F.size(at) - 5), lambda i: F.xxhash64(*(at[i + k] for k in range(5))))
    shingles = F.when(F.size(at) >= 5, runs).when(F.size(at) > 0, F.array(F.xxhash64(at))).otherwise(F.array(F.xxhash64(text)))
    df = df.withColumn("__all", shingles).drop("__words")
    highest = -(2**63) + 2**64 // fraction
    low = F.filter("__all", lambda h: h < F.lit(highest))
    df = df.withColumn("__low", low)
    kept = F.when(F.size("__low") > 0, F.array_sort(F.array_distinct("__low"))).otherwise(F.array(F.array_min("__all")))
    return df.withColumn(name, kept).drop("__all", "__low")


def containment(a: Column, b: Column) -> Column:
    """Share of the smaller fingerprint that the larger one holds, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b))


def as_text(sketch: Column) -> Column:
    """Hashes in hexadecimal, joined by commas."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), ",")


def with_next(df: DataFrame, key: str, value: str, name: str, bucket_rows: int = BUCKET_ROWS) -> tuple[DataFrame, Window]:
    """Adds ``name``: the ``value`` of the row with the next larger ``key``; after the last comes the first.

    Rows are dealt into key ranges of about ``bucket_rows``. The first row of
    each range is also sent to the range before, marked ``__copy``, so every
    range finds its rows' successors alone. Returns the window over the ranges
    too: later columns can look ahead the same way; drop the copies afterwards.
    """
    count, least = df.agg(F.count(key), F.min(key)).first()
    parts = max(1, -(-count // bucket_rows))
    bounds = []
    if count:
        shares = [i / parts for i in range(1, parts)]
        inner = df.agg(F.percentile_approx(key, shares, 20 * parts)).first()[0] if shares else []
        bounds = sorted({least, *inner})
    # Two short looks, in every n-th bound and then between two of them, find a row's range.
    stride = max(1, int(len(bounds) ** 0.5))
    every = F.lit(bounds).cast("array<bigint>") if bounds else F.array().cast("array<bigint>")
    coarse = F.lit(bounds[stride - 1 :: stride]).cast("array<bigint>") if bounds else every
    df = df.withColumn("__skip", F.size(F.filter(coarse, lambda b: b <= F.col(key))) * stride)
    near = F.slice(every, F.col("__skip") + 1, stride)
    df = df.withColumn("__range", F.col("__skip") + F.size(F.filter(near, lambda b: b <= F.col(key)))).drop("__skip")
    own = F.struct(F.col("__range").alias("range"), F.lit(0).alias("copy"))
    before = F.struct(
        F.when(F.col("__range") == 1, len(bounds)).otherwise(F.col("__range") - 1).alias("range"),
        F.when(F.col("__range") == 1, 2).otherwise(1).alias("copy"),
    )
    first = F.coalesce(F.try_element_at(every, F.greatest(F.col("__range"), F.lit(1))) == F.col(key), F.lit(False))
    df = df.withColumn("__to", F.explode(F.when(first, F.array(own, before)).otherwise(F.array(own)))).drop("__range")
    df = df.withColumn("__range", F.col("__to.range")).withColumn("__copy", F.col("__to.copy")).drop("__to")
    window = Window.partitionBy("__range").orderBy(F.col("__copy") == 2, key, F.xxhash64(value))
    return df.withColumn(name, F.lead(value).over(window)), window


def fingerprint_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every text, of its edited text, and how alike text, edited text and next text are.

    The edited text ends with the beginning of the next document, in id order,
    in place of its own second half. Null texts count as empty. Rows with null
    ids come before all others and see only each other as next, the last of them
    an empty text.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    df, window = with_next(docs, "doc_id", "text", "next")
    df = df.withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - half),
        F.substring(F.coalesce("next", F.lit("")), F.lit(1), half),
    )
    df = df.withColumn("edited", edited).drop("next")
    df = df.withColumn("edited_sha256", F.sha2(F.encode("edited", "UTF-8"), 256))
    df = add_sketch(df, F.col("text"), "sketch").withColumn("next_sketch", F.lead("sketch").over(window)).drop("text")
    df = add_sketch(df.where("__copy = 0"), F.col("edited"), "edited_sketch")
    return df.select(
        F.col("doc_id").alias(id_column), "n_chars", "edited_sha256", as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        F.coalesce(containment(F.col("sketch"), F.col("next_sketch")), F.lit(0.0)).alias("near_next"),
    )
