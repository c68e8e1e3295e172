"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated, repeated once per allowed epoch, and split into blocks. Each block slot in
the mix (the `seat` column) goes to the source with the highest quotient of its weight divided by 1, 3, 5 and so on,
until that source is exhausted. Slots fill shards in allocation order, so each shard has an integer quota per source,
and a training run that stops after any shard has still seen the target proportions. A seeded shuffle then selects
which blocks each source contributes.

Only built-in Spark functions are used. Planning needs only word counts, and all ranks and running sums go through
`split_series`, so neither a large source nor a large number of sources is processed in a single task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.columns import is_finite
from sensorframe.operators.series import split_series, with_running_aggregate
from sensorframe.operators.skew import explode_range, skew_join
from sensorframe.storage import enable_checkpoints

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"
DEFAULT_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEED = 0
WORDS_PER_BLOCK = 2048
BLOCKS_PER_SHARD = 16_384
# The block size is reduced until the lowest-weight source is due this many blocks, so rounding barely affects its share.
MIN_BLOCKS = 256
# A source with more documents or blocks than this is split across tasks if it would otherwise cause a straggler.
MAX_UNSPLIT_ROWS = 4096


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents with round-robin source weights of 5, 2 and 1, and return the words sampled per document."""
    plan = mix_sources(
        spark.read.parquet(f"{data_dir}/documents.parquet"), DEFAULT_WEIGHTS
    )
    return plan.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix. It holds only metadata; use `passages` to fetch the text.

    `sources` has each `source` with its `source_size`, `weight` and `target`. `quotas` has the number of blocks each
    source contributes to each `shard`. `spans` has one row per part of a document within a block: `n_words` starting
    at `first_word`, plus the block's `shard` and `seat`, which are null if the block was not selected.
    """

    sources: DataFrame
    quotas: DataFrame
    spans: DataFrame
    block_words: int

    def usage(self) -> DataFrame:
        """Return each document with its `size`, source statistics and number of words `taken`, including repeats."""
        words_taken = F.sum(
            F.when(F.col("seat").isNotNull(), F.col("n_words")).otherwise(0)
        ).alias("taken")
        doc_cols = ["doc_id", "source", "size", "source_size", "target"]
        return (
            self.spans.groupBy("source_key", "doc_no", *doc_cols)
            .agg(words_taken)
            .select(*doc_cols, "taken")
        )

    def passages(self, documents: DataFrame) -> DataFrame:
        """Return the `text` of each selected span. Sort a shard by `seat` and `place` to get its training data."""
        selected_spans = (
            self.spans.filter(F.col("seat").isNotNull())
            .groupBy("source_key", "doc_no", "doc_id", "text_hash")
            .agg(
                F.collect_list(
                    F.struct("shard", "seat", "place", "first_word", "n_words")
                ).alias("spans")
            )
        )
        texts = documents.select(
            F.struct("doc_id").alias("id"),
            F.xxhash64("text").alias("text_hash"),
            "text",
        )

        def with_text(span: Column) -> Column:
            words = F.slice(
                "words", (span.first_word + 1).cast("int"), span.n_words.cast("int")
            )
            return span.withField("text", F.array_join(words, ""))

        # Wrapping this in explode stops Spark from re-tokenising a long document for every span.
        words = F.explode(
            F.array(
                F.regexp_extract_all(
                    "text", F.lit(WORD_PATTERN + WHITESPACE_PATTERN), 0
                )
            )
        ).alias("words")
        return (
            selected_spans.withColumn("id", F.struct("doc_id"))
            .join(texts.dropDuplicates(["id", "text_hash"]), ["id", "text_hash"])
            .select("doc_id", "spans", words)
            .select("doc_id", F.inline(F.transform("spans", with_text)))
        )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame | Sequence[float],
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = WORDS_PER_BLOCK,
    shard_blocks: int = BLOCKS_PER_SHARD,
    seed: int = SEED,
) -> MixPlan:
    """Plan a mix of `share` times the total word count of `documents`, which need `doc_id`, `source` and `text`.

    `weights` is a DataFrame of `source` and `weight`, or a list assigned round-robin to the sources in code point
    order, nulls last. A source's target is proportional to its weight but capped at `max_epochs` times its size; the
    excess is redistributed to the other sources. Each source ends within about one block of its target, and uses all
    blocks of an epoch before starting the next. Ties between quotients are broken by source order.

    Null is a distinct source, and null text has zero words. Sources with no words or without a positive, finite
    weight contribute nothing; duplicate weight rows are summed. Every row counts as a document, including duplicates
    and rows with a null id. Other columns are ignored, and empty input gives an empty plan. The plan is deterministic.
    """
    if share < 0 or min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError(
            "The share must not be negative, and epochs, blocks and shards must be at least 1."
        )
    enable_checkpoints(documents.sparkSession)
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = documents.select(
        "doc_id",
        _source_key(),
        word_count.alias("size"),
        F.xxhash64("text").alias("text_hash"),
    )
    doc_sizes = doc_sizes.checkpoint()

    sources = _with_weights(
        doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size")), weights
    )
    sources = sources.withColumn(
        "supply", max_epochs * F.col("source_size")
    ).checkpoint()
    words_per_weight, min_weight = _solve_water_filling(sources, share)
    block_words = max(
        min(math.floor(words_per_weight * min_weight / MIN_BLOCKS), block_words), 1
    )
    source = F.when(F.col("source_key") != "1", F.substr("source_key", F.lit(2)))
    sources = sources.withColumns(
        {
            "source": source,
            "target": F.least("supply", words_per_weight * F.col("weight")),
        }
    )

    # Bound the candidates: no slot goes to a quotient so low that the lowest-weight source would get an extra block.
    slots = _apportion_slots(
        sources, block_words, words_per_weight / block_words + 1 / min_weight
    )
    slots = slots.withColumn(
        "shard", _integer_divide(F.col("seat"), shard_blocks)
    ).checkpoint()
    quotas = slots.groupBy("shard", "source_key").agg(F.count("*").alias("quota"))
    slot_counts = quotas.groupBy("source_key").agg(F.sum("quota").alias("seats"))

    # A block belongs to the epoch in which it starts. Blocks in a source's final epoch are randomly sampled.
    last_epoch = _integer_divide(
        (F.col("seats") - 1) * block_words, F.col("source_size")
    )
    n_blocks = _integer_divide(
        (last_epoch + 1) * F.col("source_size") + block_words - 1, block_words
    )
    sources = (
        sources.join(slot_counts, "source_key", "left")
        .withColumn("n_blocks", n_blocks)
        .checkpoint()
    )
    selected_blocks = (
        _shuffle_blocks(sources, block_words, seed)
        .join(slots, ["source_key", "turn"])
        .drop("turn")
    )

    return MixPlan(
        sources.select("source", "source_size", "weight", "target"),
        quotas.select("shard", source.alias("source"), "quota"),
        _split_documents_by_block(
            doc_sizes, sources, selected_blocks, block_words, max_epochs
        ),
        block_words,
    )


def _source_key() -> Column:
    """Return a non-null string key that preserves the sort order of `source`, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("source_key")


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    def sanitise_weight(weight: Column) -> Column:
        return F.when(is_finite(weight) & (weight > 0), weight).otherwise(0.0)

    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(_source_key()).agg(
            F.sum(sanitise_weight(F.col("weight").cast("double"))).alias("weight")
        )
        return sources.join(source_weights, "source_key", "left").fillna(0.0, "weight")
    round_robin_weight = F.lit([float(weight) for weight in weights])[
        F.col("pos") % len(weights)
    ]
    return _with_global_rank(sources, ["source_key"]).select(
        *sources.columns, sanitise_weight(round_robin_weight).alias("weight")
    )


def _solve_water_filling(sources: DataFrame, share: float) -> tuple[float, float]:
    """Return the words per unit weight after redistributing capped sources' excess, and the minimum positive weight.

    Sources are exhausted in order of supply per unit weight. Capping an exhausted source raises the water level for
    the rest, and capping any other lowers it, so the solution is the maximum level over all prefixes of that order.
    """
    has_weight = F.col("weight") > 0
    totals = sources.agg(
        F.sum("source_size"),
        F.sum("weight"),
        F.min(F.when(has_weight, F.col("weight"))),
    )
    total_size, total_weight, min_weight = totals.first()
    if min_weight is None:
        return 0.0, 1.0
    weighted_sources = sources.filter(has_weight).withColumn(
        "lasts", F.col("supply") / F.col("weight")
    )
    ranked = _with_global_rank(weighted_sources, ["lasts", "source_key"])
    for name in ("supply", "weight"):
        ranked = with_running_aggregate(
            ranked, ["table"], f"capped_{name}", F.sum, F.col(name)
        ).fillna(0, f"capped_{name}")
    remaining_weight = F.greatest(total_weight - F.col("capped_weight"), "weight")
    return (
        ranked.agg(
            F.max((share * total_size - F.col("capped_supply")) / remaining_weight)
        ).first()[0],
        min_weight,
    )


def _apportion_slots(
    sources: DataFrame, block_words: int, blocks_per_weight: float
) -> DataFrame:
    """Allocate slots by highest quotient. `seat` is a slot's global index and `turn` is its index within the source.

    Each source has `blocks_per_weight` times its weight in candidates, capped by its supply. The total slot count is
    all blocks of the exhausted sources, whose last block may be partial, plus enough to cover the other targets.
    """
    available_blocks = _integer_divide(F.col("supply") + block_words - 1, block_words)
    target_blocks = F.when(
        F.col("target") >= F.col("supply"), available_blocks
    ).otherwise(F.col("target") / block_words)
    total_slots = round(
        sources.agg(F.sum(target_blocks.cast("decimal(28, 6)"))).first()[0] or 0
    )

    candidates = _repeat_rows(
        sources,
        "turn",
        F.least(available_blocks, F.floor(F.col("weight") * blocks_per_weight + 0.5)),
    )
    quotient = F.col("weight") / (2 * F.col("turn") + 1)
    ranked = _with_global_rank(
        candidates.select("source_key", "turn", (-quotient).alias("claim")),
        ["claim", "source_key", "turn"],
    )
    return ranked.filter(F.col("pos") < total_slots).select(
        "source_key", "turn", F.col("pos").alias("seat")
    )


def _shuffle_blocks(sources: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign each `block` its rank within the source (`turn`), ordered by epoch and then by a seeded hash."""
    blocks = _repeat_rows(sources, "block", F.col("n_blocks")).select(
        "source_key",
        "block",
        _integer_divide(F.col("block") * block_words, F.col("source_size")).alias(
            "epoch"
        ),
        F.xxhash64(F.lit(seed).cast("long"), "source_key", "block").alias("lot"),
    )
    shuffled = split_series(
        blocks.checkpoint(),
        ["source_key"],
        ["epoch", "lot", "block"],
        uncut_rows=MAX_UNSPLIT_ROWS,
    )
    return shuffled.select("source_key", "block", F.col("pos").alias("turn"))


def _split_documents_by_block(
    doc_sizes: DataFrame,
    sources: DataFrame,
    selected_blocks: DataFrame,
    block_words: int,
    max_epochs: int,
) -> DataFrame:
    """Split documents into spans at block boundaries. A document that overlaps no block keeps a single row."""
    ordered_docs = split_series(
        doc_sizes,
        ["source_key"],
        ["doc_id", "text_hash", "size"],
        uncut_rows=MAX_UNSPLIT_ROWS,
    )
    doc_offsets = with_running_aggregate(
        ordered_docs, ["source_key"], "offset", F.sum, F.col("size")
    ).fillna(0, "offset")
    doc_offsets = doc_offsets.select(
        *doc_sizes.columns, "offset", F.col("pos").alias("doc_no")
    )
    source_stats = sources.select(
        "source_key", "source", "source_size", "target", "n_blocks"
    )

    def build_epoch_spans(epoch: Column) -> Column:
        start = epoch * F.col("source_size") + F.col("offset")
        end = start + F.col("size")

        def build_span(block: Column) -> Column:
            span_start = F.greatest(start, block * block_words)
            return F.struct(
                block.alias("block"),
                (span_start - block * block_words).alias("place"),
                (span_start - start).alias("first_word"),
                (F.least(end, (block + 1) * block_words) - span_start).alias("n_words"),
            )

        first_block = _integer_divide(start, block_words)
        last_block = F.least(
            _integer_divide(end - 1, block_words), F.col("n_blocks") - 1
        )
        has_spans = (F.col("size") > 0) & (first_block < F.col("n_blocks"))
        return F.when(
            has_spans, F.transform(F.sequence(first_block, last_block), build_span)
        )

    spans = F.flatten(
        F.array_compact(
            F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)), build_epoch_spans)
        )
    )
    # Give each document without spans its own negative block number to avoid skew on a null join key.
    return (
        skew_join(doc_offsets, source_stats, ["source_key"], census=doc_sizes)
        .select("*", F.inline_outer(spans))
        .withColumn("block", F.coalesce("block", -1 - F.col("doc_no")))
        .join(selected_blocks.hint("shuffle_hash"), ["source_key", "block"], "left")
        .drop("block", "offset", "n_blocks")
    )


def _with_global_rank(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Add a global rank `pos` by treating all rows as one split series with the constant key `table`."""
    return split_series(
        df.withColumn("table", F.lit(0)).checkpoint(), ["table"], order_by
    )


def _repeat_rows(sources: DataFrame, index_col: str, n_repeats: Column) -> DataFrame:
    return explode_range(
        sources.filter(n_repeats > 0), index_col, F.lit(0).cast("long"), n_repeats - 1
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide using integer arithmetic, which stays exact beyond double precision."""
    return F.call_function("div", dividend, F.lit(divisor))
