"""Mix sources by temperature sampling, using only Spark SQL.

A source's weight is proportional to its token share raised to an exponent: 1 keeps the natural distribution and 0 makes
it uniform. The exponent is chosen to just meet an entropy target for the weights, or a limit on epochs. Each source
then fills its quota of the token budget epoch by epoch, with its document blocks in a new order each time.

Only ids and counts are shuffled, and neither sources nor documents are collected to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    ln,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from statmart.llm.corpus import document_key, read_documents, text_or_empty
from statmart.operators.joins import lookup_join
from statmart.operators.ordered import OrderedGroups
from statmart.sources.scratch import materialize, materialize_with_metrics

_HALVINGS_PER_JOB = 8
_BISECTION_JOBS = 4
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixingConfig:
    """Targets and limits for source mixing.

    Weights are flattened until their entropy is `entropy` times that of a uniform distribution, provided no source is
    repeated more than `max_epochs` times. `budget` is the size of the mix as a multiple of the corpus token count.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self) -> None:
        if not (0 <= self.entropy <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError(
                "The entropy must be from 0 to 1, and the budget positive and within the epoch limit"
            )


def compute_source_weights(
    source_totals: DataFrame, config: MixingConfig = MixingConfig()
) -> DataFrame:
    """Add the shared `exponent` and each source's `weight` and token `quota`, computed from `source_tokens`.

    Sources with no tokens are dropped.
    """
    tokens = col("source_tokens")
    source_totals, metrics = materialize_with_metrics(
        source_totals.filter(tokens > 0), tokens=F.sum(tokens).cast("double")
    )
    exponent = _bisect_exponent(source_totals, config)
    weight = F.pow(tokens, exponent) / lit(
        source_totals.agg(F.sum(F.pow(tokens, exponent))).first()[0]
    )
    quota = F.round(weight * config.budget * lit(metrics["tokens"])).cast("bigint")
    return source_totals.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def build_mixing_plan(
    docs: DataFrame,
    config: MixingConfig = MixingConfig(),
    token_count: Column | None = None,
    block_documents: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sampled occurrence: its `document` key, `source`, `n_tokens`, `epoch`, `block` and `position`.

    `token_count` defaults to the word count. A document is sampled if at least half of it fits its source's quota, so
    the quota is met to within half a document and sample counts within a source differ by at most one. `position` is
    the fraction of the quota preceding the occurrence; reading in that order preserves the `weight`s throughout.

    A null source is treated as its own source. Documents with no tokens are never sampled. Rows with the same id, text
    and source are grouped into one document, with their row count in `copies` and their tokens summed.
    """
    return _sample_to_quota(
        _build_sampling_units(docs, token_count), config, block_documents, seed
    ).withColumn("source", col("source.name"))


def mix_sources(
    docs: DataFrame,
    config: MixingConfig = MixingConfig(),
    token_count: Column | None = None,
    block_documents: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each input row, unchanged, as many times as `build_mixing_plan` samples it. Row order is unspecified."""
    units = _build_sampling_units(docs, token_count)
    join_keys = ["document", "source"]
    samples = _sample_to_quota(units, config, block_documents, seed).select(
        *join_keys, lit(1).alias("uses")
    )
    sample_counts = (
        samples.unionByName(units.select(*join_keys, lit(0).alias("uses")))
        .groupBy(*join_keys)
        .agg(F.sum("uses").alias("uses"))
    )
    rows = docs.select(struct("*").alias("row"), document_key(), _source_key())
    rows = lookup_join(rows, materialize(sample_counts.filter("uses != 1")), join_keys)
    repeats = array_repeat(lit(0), coalesce("uses", lit(1)).cast("int"))
    return rows.select("row", explode(repeats)).select("row.*")


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mixing plan for all sources, with near-uniform weights and a token budget equal to the corpus size."""
    plan = build_mixing_plan(read_documents(spark, data_dir))
    return plan.select(
        "document.doc_id", *(name for name in plan.columns if name != "document")
    )


def _source_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return struct(col("source").alias("name")).alias("source")


def _build_sampling_units(docs: DataFrame, token_count: Column | None) -> DataFrame:
    n_tokens = (
        regexp_count(text_or_empty(), lit(r"\S+"))
        if token_count is None
        else greatest(token_count, lit(0))
    )
    rows = docs.select(
        document_key(), _source_key(), n_tokens.cast("bigint").alias("n_tokens")
    )
    units = rows.groupBy("document", "source").agg(
        F.sum("n_tokens").alias("n_tokens"), count("*").alias("copies")
    )
    return materialize(units)


def _bisect_exponent(source_totals: DataFrame, config: MixingConfig) -> float:
    """Find the smallest exponent at which the entropy is at most its target and no source exceeds the epoch limit.

    Both decrease as the exponent increases. Each job evaluates all possible midpoints of the next eight bisection steps.
    """
    exponent = col("exponent")
    tokens = col("source_tokens")
    raw_weight = F.pow(tokens, exponent)
    entropy = ln(F.sum(raw_weight)) - exponent * F.sum(raw_weight * ln(tokens)) / F.sum(
        raw_weight
    )
    max_source_epochs = (
        config.budget * F.sum(tokens) * F.max(raw_weight / tokens) / F.sum(raw_weight)
    )
    meets_entropy_target = (
        entropy >= config.entropy * ln(count("*")) - _ROUNDING_TOLERANCE
    )
    should_increase = meets_entropy_target | (
        max_source_epochs > config.max_epochs + _ROUNDING_TOLERANCE
    )
    low, width = 0.0, 1.0
    for _ in range(_BISECTION_JOBS):
        width /= 1 << _HALVINGS_PER_JOB
        steps = source_totals.select(
            tokens, explode(sequence(lit(1), lit(1 << _HALVINGS_PER_JOB))).alias("step")
        )
        candidates = (
            steps.withColumn("exponent", low + col("step") * width)
            .groupBy("exponent")
            .agg(should_increase)
        )
        low = max(
            (candidate for candidate, too_low in candidates.collect() if too_low),
            default=low,
        )
        if low >= 1:
            break
    return min(low + width, 1.0)


def _sample_to_quota(
    units: DataFrame, config: MixingConfig, block_documents: int, seed: int
) -> DataFrame:
    units = units.filter("n_tokens > 0")
    source_totals = units.groupBy("source").agg(
        F.sum("n_tokens").alias("source_tokens"),
        ceil(count("*") / block_documents).alias("n_blocks"),
    )
    source_weights = compute_source_weights(source_totals, config)
    block_assignments = lookup_join(
        units, source_weights.select("source", "n_blocks"), ["source"], "inner"
    )
    block_assignments = block_assignments.withColumn(
        "block", pmod(xxhash64(lit(seed), "document"), "n_blocks")
    )

    # Compute each block's token offset in each epoch. A large source's running total is split across several tasks.
    blocks = block_assignments.groupBy("source", "block").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    epochs = sequence(lit(0), expr("(quota - 1) div source_tokens").cast("int"))
    schedule = lookup_join(blocks, source_weights, ["source"], "inner", units).filter(
        "quota > 0"
    )
    schedule = schedule.withColumn("epoch", explode(epochs))
    schedule = materialize(
        schedule.withColumn("draw", xxhash64(lit(seed), "source", "epoch", "block"))
    )
    schedule = OrderedGroups.of(
        schedule, ["source"], ["epoch", "draw", "block"], sized_by=schedule
    )
    schedule = schedule.with_running_totals(block_end=col("block_tokens")).rows

    block_window = Window.partitionBy("source", "block", "epoch").orderBy(
        xxhash64("draw", "document"), "document"
    )
    start_offset = (
        col("block_end")
        - col("block_tokens")
        + F.sum("n_tokens").over(block_window)
        - col("n_tokens")
    )
    scheduled_docs = block_assignments.join(
        schedule.drop("n_blocks"), ["source", "block"]
    ).withColumn("start", start_offset)
    return scheduled_docs.filter("2 * start + n_tokens <= 2 * quota").select(
        *("document", "source", "n_tokens", "copies", "epoch", "block"),
        (col("start") / col("quota")).alias("position"),
        *("weight", "exponent"),
    )
