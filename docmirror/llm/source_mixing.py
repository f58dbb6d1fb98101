"""Mix sources towards a target by temperature.

Every source's share of all words is raised to one exponent and normalised.
At 1 the sources keep their sizes, at 0 all weigh the same; the exponent in
between is found by bisection, to meet a wanted entropy or to keep the most
repeated source below a limit. Weights turn into documents by permuting each
source's blocks anew for every pass over it, up to its part of the budget.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmirror.llm.documents import keyed, read, restored

#: Words in a block of the largest source; all sources have as many blocks at most.
#: Blocks are permuted whole, and only the last of a source is cut.
BLOCK_WORDS = 100_000
#: Sources whose sizes agree to this fraction of a doubling count as one size in the bisection.
SIZE_STEPS = 256


def temperature_exponent(sizes: dict[float, int], budget: float, max_repeats: float | None, entropy: float | None) -> float:
    """The exponent in [0, 1] that meets the goal, from how many sources have each size.

    With ``entropy`` (in nats) weights get that entropy, or the nearest
    possible. Else it is the smallest exponent at which no source is seen more
    than ``max_repeats`` times; 1 if none is small enough.
    """
    if not sizes:
        return 1.0
    total = sum(size * n for size, n in sizes.items())

    def too_even(exponent: float) -> bool:
        mass = {size: (size / total) ** exponent for size in sizes}
        norm = sum(mass[size] * n for size, n in sizes.items())
        if entropy is not None:
            return -sum(n * mass[size] / norm * math.log(mass[size] / norm) for size, n in sizes.items()) > entropy
        return max(budget * mass[size] / norm / size for size in sizes) > max_repeats

    if not too_even(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if too_even(middle) else (low, middle)
    return high


def mix_sources(
    docs: DataFrame, budget: int | None = None, max_repeats: float = 1.25, entropy: float | None = None, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """Draw documents so that each source gets its tempered share of ``budget`` words.

    The budget is the corpus size unless given. Returns columns of ``docs``
    and, replacing columns of the same name, ``n_words``, ``epoch`` (0 for the
    first time a document is seen) and ``position`` (0 to 1; sorting by it
    gives an even mixture throughout). A document comes once per pass over its
    source, and at most one pass is partial. A source never exceeds its part and misses
    it by less than one document.

    Null is a source of its own. Texts without words cost nothing and come
    along with their block; a source without any words is left out. Rows equal
    in id and text stay together. An empty table gives an empty one.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("long")
    origin = F.coalesce(F.concat(F.lit("="), F.col("rest").getField(source_col).cast("string")), F.lit(""))
    source = keyed(docs, id_col, text_col).withColumns({"n_words": words, "origin": origin})
    counted = source.select("key", "origin", "n_words").checkpoint()
    sizes = counted.groupBy("origin").agg(F.sum("n_words").alias("size")).where("size > 0").checkpoint()

    total = sizes.agg(F.sum("size")).first()[0] or 0
    wanted = total if budget is None else budget
    steps = sizes.groupBy(F.round(F.log2("size") * SIZE_STEPS).alias("step")).count().collect()
    exponent = temperature_exponent({2 ** (r["step"] / SIZE_STEPS): r["count"] for r in steps}, wanted, max_repeats, entropy)
    norm = sizes.agg(F.sum(F.pow(F.col("size") / F.lit(max(total, 1)), F.lit(exponent)))).first()[0] or 1.0
    plan = sizes.select(
        "origin", "size",
        (F.pow(F.col("size") / F.lit(max(total, 1)), F.lit(exponent)) / norm * wanted).alias("part"),
    )

    largest = sizes.agg(F.max("size")).first()[0] or 0
    block = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(largest // BLOCK_WORDS + 1))

    # passes over each source, block by block; only the block where the part ends is cut
    order = Window.partitionBy("origin", "epoch").orderBy(F.xxhash64("block", "epoch", F.lit(seed)), "block")
    passes = (
        counted.groupBy("origin", block.alias("block")).agg(F.sum("n_words").alias("words"))
        .join(plan, "origin")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.floor(F.col("part") / F.col("size")).cast("int"))))
        .withColumn("start", F.col("epoch") * F.col("size") + F.sum("words").over(order) - F.col("words"))
        .where("start < part")
        .select("origin", "block", "epoch", "start", "part", (F.col("start") + F.col("words") > F.col("part")).alias("cut"))
        .checkpoint()
    )
    inner = Window.partitionBy("origin", "block", "epoch").orderBy(F.xxhash64("key", "epoch", F.lit(seed)), "key")
    last = (
        counted.withColumn("block", block).join(passes.where("cut"), ["origin", "block"])
        .withColumn("end", F.col("start") + F.sum("n_words").over(inner))
        .where("end <= part").select("key", "epoch").distinct().withColumn("fits", F.lit(True))
    )
    drawn = source.withColumn("block", block).join(passes, ["origin", "block"]).join(last, ["key", "epoch"], "left").where("not cut or fits")
    placed = drawn.withColumn("position", (F.col("start") + F.pmod(F.xxhash64("key", "epoch"), F.lit(BLOCK_WORDS))) / (F.col("part") + BLOCK_WORDS))
    return restored(placed, docs, ["n_words", "epoch", "position"], id_col, text_col)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A mixture as large as the corpus, as even as it gets with no source seen over 1.25 times."""
    mixed = mix_sources(read(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "source", "n_words", "epoch", "position")
