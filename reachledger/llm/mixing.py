"""Sample a corpus to target token shares by iterative proportional fitting (raking), using only DataFrame functions.

Documents are aggregated into cells, one per combination of source, language and topic. Cell weights are rescaled
until every marginal matches its target. Each weight is capped at 1, so no document is repeated, and used as the
sampling probability of the cell's documents. The corpus is read twice and never shuffled, unless there are too
many cells to broadcast.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from reachledger.llm.joins import join_lookup_table, quoted
from reachledger.operators.keyed import attach
from reachledger.workspace import work_table

UNKNOWN = "unknown"
DIMENSIONS = ("source", "lang", "topic")

# Lowercase keywords per topic. A text is assigned the first topic with a matching keyword.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright", "rights reserved", "terms of use"),
    "technical": ("password", "token", "http://", "https://", "function"),
    "contact": ("@", "phone", "contact us"),
}

_ITERATIONS_PER_CHECK = 5

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MixConfig:
    """Target composition and size of the data mix.

    ``targets`` maps a dimension to relative token shares by value; unlisted values are excluded. Other dimensions
    target their current shares raised to ``temperature``, which upweights small groups by a factor of at most about
    ``max_boost``. The mix uses the fraction ``scarcest_use`` of the value that would be exhausted first, or contains
    ``token_budget`` tokens if that is less. The defaults sample about half of the corpus.
    """

    targets: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    temperature: float = 0.7
    max_boost: float = 1.5
    scarcest_use: float = 0.8
    token_budget: int | None = None
    tolerance: float = 1e-3
    max_sweeps: int = 40
    seed: int = 0

    def __post_init__(self) -> None:
        if unknown := set(self.targets) - set(DIMENSIONS):
            raise ValueError(
                f"Targets can be set for {DIMENSIONS}, not for {sorted(unknown)}"
            )
        if any(
            not shares or min(shares.values()) < 0 for shares in self.targets.values()
        ):
            raise ValueError(
                "A dimension's targets must name some value, and none may be negative"
            )


def infer_topic_from_keywords(
    keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS, default: str = "general"
) -> Column:
    """Infer a coarse topic from keywords in ``text``, for corpora without topic labels."""

    def match_topic(text: Column) -> Column:
        matches = (
            when(reduce(or_, map(text.contains, words)), topic)
            for topic, words in keywords.items()
        )
        return coalesce(*matches, lit(default))

    # Binding the text to a lambda argument lowercases it once instead of once per keyword.
    return transform(array(lower("text")), match_topic)[0]


def _with_cell_and_token_count(docs: DataFrame, topic: Column) -> DataFrame:
    """Pack each row into a struct and add its cell dimensions and token count."""
    dimension_cols = {"source": col("source"), "lang": col("lang"), "topic": topic}
    return docs.select(
        struct(*map(quoted, docs.columns)).alias("row"),
        *(
            coalesce(column.cast("string"), lit(UNKNOWN)).alias(name)
            for name, column in dimension_cols.items()
        ),
        coalesce(regexp_count("text", lit(r"\S+")), lit(0))
        .cast("long")
        .alias("n_tokens"),
    )


def calibrate_sampling(
    docs: DataFrame,
    topic: Column,
    config: MixConfig = MixConfig(),
    max_single_task_cells: int = 100_000,
) -> DataFrame:
    """Return the dimensions, ``tokens`` and sampling ``probability`` of each cell that has tokens.

    If empty cells make the targets infeasible, fitting stops after ``max_sweeps`` iterations with a warning. Up to
    ``max_single_task_cells`` cells are fitted without a shuffle; larger inputs use aggregations and joins, with the
    same result.
    """
    cells = (
        _with_cell_and_token_count(docs, topic)
        .groupBy(*DIMENSIONS)
        .agg(F.sum("n_tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    for name, shares in config.targets.items():
        cells = cells.filter(
            col(name).isin([value for value, share in shares.items() if share > 0])
        )
    cells = work_table(cells)
    raking = _Raking(config, in_one_task=cells.count() <= max_single_task_cells)

    fitted = raking.with_targets(cells)
    for iteration in range(0, config.max_sweeps, _ITERATIONS_PER_CHECK):
        fitted = raking.swept(
            fitted, min(_ITERATIONS_PER_CHECK, config.max_sweeps - iteration)
        )
        max_error = fitted.agg(F.max("miss")).first()[0]
        if max_error is None or max_error <= config.tolerance:
            break
    else:
        _log.warning("The mix misses its targets after %d sweeps", config.max_sweeps)
    # Round off floating-point noise that depends on the summation order.
    return fitted.select(
        *DIMENSIONS,
        "tokens",
        F.round(least("weight", lit(1.0)), 10).alias("probability"),
    )


@dataclass(frozen=True)
class _Raking:
    recipe: MixConfig
    in_one_task: bool

    def _with_marginal(
        self, cells: DataFrame, dimension: str, amount: Column, output_col: str
    ) -> DataFrame:
        if self.in_one_task:
            return cells.coalesce(1).withColumn(
                output_col, F.sum(amount).over(Window.partitionBy(dimension))
            )
        cells = work_table(cells.drop(output_col))
        return attach(
            cells,
            cells.groupBy(dimension).agg(F.sum(amount).alias(output_col)),
            [dimension],
        )

    def with_targets(self, cells: DataFrame) -> DataFrame:
        """Add the target token count for each of a cell's dimension values, and an initial ``weight``."""
        config = self.recipe
        for name in DIMENSIONS:
            cells = self._with_marginal(cells, name, col("tokens"), f"{name}_tokens")
        cells = work_table(cells)

        def normalize_boosts(boosts: dict[str, Column]) -> dict[str, Column]:
            means = cells.agg(
                *(
                    F.sum(boost * col("tokens")) / F.sum("tokens")
                    for boost in boosts.values()
                )
            ).first()
            return {
                name: boost / (mean or 1.0)
                for (name, boost), mean in zip(boosts.items(), means, strict=True)
            }

        # A value's boost is its share of the mix divided by its share of the corpus.
        boosts = normalize_boosts(
            {name: self._wanted(name) / col(f"{name}_tokens") for name in DIMENSIONS}
        )
        capped_boosts = {
            name: least(boosts[name], lit(config.max_boost))
            for name in boosts.keys() - config.targets
        }
        boosts = normalize_boosts(boosts | capped_boosts)
        largest_boost, total_tokens = cells.agg(
            F.max(greatest(*boosts.values())), F.sum("tokens")
        ).first()
        sample_fraction = config.scarcest_use / (largest_boost or 1.0)
        if config.token_budget is not None:
            sample_fraction = min(
                sample_fraction, config.token_budget / (total_tokens or 1)
            )
        targets = (
            (col(f"{name}_tokens") * boost * sample_fraction).alias(f"{name}_target")
            for name, boost in boosts.items()
        )
        return cells.select(
            *DIMENSIONS, "tokens", *targets, lit(sample_fraction).alias("weight")
        )

    def _wanted(self, dimension: str) -> Column:
        if shares := self.recipe.targets.get(dimension):
            map_args = (
                lit(item)
                for value, share in shares.items()
                for item in (value, float(share))
            )
            return create_map(*map_args)[col(dimension)]
        return F.pow(f"{dimension}_tokens", self.recipe.temperature)

    def swept(self, cells: DataFrame, n_iterations: int) -> DataFrame:
        """Rescale the weights to each dimension's targets in turn, ``n_iterations`` times.

        ``miss`` is a cell's largest relative correction in the last iteration.
        """
        expected_tokens = col("tokens") * least("weight", lit(1.0))
        for _ in range(n_iterations):
            cells = cells.withColumn("miss", lit(0.0))
            for name in DIMENSIONS:
                factor = coalesce(try_divide(f"{name}_target", "marginal"), lit(1.0))
                updates = {
                    "weight": col("weight") * factor,
                    "miss": greatest("miss", F.abs(factor - 1)),
                }
                cells = self._with_marginal(
                    cells, name, expected_tokens, "marginal"
                ).withColumns(updates)
        return work_table(cells)


def _with_sampled_flag(docs: DataFrame, topic: Column, config: MixConfig) -> DataFrame:
    cells = calibrate_sampling(docs, topic, config).drop("tokens")
    weighted_docs = join_lookup_table(
        _with_cell_and_token_count(docs, topic), cells, DIMENSIONS
    ).fillna({"probability": 0.0})
    sampling_key = coalesce(col("row.doc_id").cast("long"), xxhash64("row.text"))
    uniform_draw = shiftrightunsigned(
        xxhash64(sampling_key, lit(f"mix {config.seed}")), 11
    ) / float(1 << 53)
    return weighted_docs.withColumn("sampled", uniform_draw < col("probability"))


def compute_sampling_decisions(
    docs: DataFrame, topic: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, cell dimensions, ``n_tokens`` (words), ``probability`` and ``sampled`` flag.

    ``topic`` is a column of ``docs`` or an expression such as ``infer_topic_from_keywords()``. A null source, language
    or topic becomes "unknown". Null or blank texts have no tokens, and a cell without tokens has probability 0.
    Sampling hashes the id, or the text if the id is null, so retries and duplicate rows get the same decision. Long
    texts are not truncated. Other columns are ignored regardless of their names, and empty input returns no rows.
    """
    return _with_sampled_flag(docs, topic, config).select(
        "row.doc_id", *DIMENSIONS, "n_tokens", "probability", "sampled"
    )


def mix(docs: DataFrame, topic: Column, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the rows sampled by ``compute_sampling_decisions``, with all their original columns."""
    return _with_sampled_flag(docs, topic, config).filter("sampled").select("row.*")
