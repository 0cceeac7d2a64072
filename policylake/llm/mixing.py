"""Sample a corpus to meet target token shares by source, language and topic simultaneously.

The first scan sums tokens per cell (an observed combination of levels). Iterative proportional
fitting then finds one factor per level, such that sampling each cell at the product of its factors,
capped at 1, satisfies all marginals. A second scan samples the documents without replacement and
without shuffling them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    regexp_count,
    when,
)

from policylake.llm.frames import column, deterministic_uniform, row_struct
from policylake.session import create_small_df

MAX_CELLS = 200_000
MAX_ITERATIONS = 1000
TOLERANCE = 1e-9

# Keywords for inferring topics when the corpus has no topic labels. The first match is used.
TOPIC_KEYWORDS = {
    "legal": ("License", "licensed", "Copyright"),
    "code": (" = ", "();"),
    "tables": (" | ",),
    "contacts": ("@",),
}
GENERAL_TOPIC = "general"


def classify_topic(
    text: Column, topic_keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword in the text, or `general` for null or no match."""
    matches = (
        when(reduce(or_, (text.contains(keyword) for keyword in keywords)), topic)
        for topic, keywords in topic_keywords.items()
    )
    return coalesce(*matches, lit(GENERAL_TOPIC))


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, as a proxy when token counts are unavailable."""
    return regexp_count(text, lit(r"\S+"))


@dataclass(frozen=True)
class Marginal:
    """One dimension of a mixture: each document's level and the target token share per level.

    `weights` is keyed by the level as a string (None for null) and need not sum to 1. Omitted
    levels get zero weight. Without `weights`, shares are proportional to each level's token count
    raised to `exponent`: 1 preserves the original distribution, and 0 makes it uniform.
    """

    level: Column
    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.7

    def __post_init__(self) -> None:
        if not all(0 <= weight < np.inf for weight in (self.weights or {}).values()):
            raise ValueError("weights must be finite and not negative")

    def weigh(self, levels: Sequence[str | None], tokens: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.where(tokens > 0, tokens**self.exponent, 0.0)
        return np.array([self.weights.get(level, 0) for level in levels], float)


def build_corpus_marginals(text_col: str = "text") -> dict[str, Marginal]:
    """Build marginals that smooth the distributions of source, lang and keyword-based topic."""
    return {
        "source": Marginal(col("source")),
        "lang": Marginal(col("lang")),
        "topic": Marginal(classify_topic(column(text_col))),
    }


def allocate_token_budget(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate by weight, capping levels at their available tokens and redistributing the rest."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        scale = (
            (budget - available[is_capped].sum()) / uncapped_weight
            if uncapped_weight
            else 0
        )
        targets = np.where(is_capped, available, weights * scale)
        if not (exceeds_available := targets > available).any():
            return targets
        is_capped |= exceeds_available


def rake(
    tokens: np.ndarray, levels: Sequence[np.ndarray], targets: Sequence[np.ndarray]
) -> np.ndarray:
    """Fit per-cell sampling probabilities to the token targets by iterative proportional fitting.

    If the marginals conflict and cannot all be met, the first dimension takes precedence.
    """
    rates = np.ones(len(tokens))
    fully_sampled = np.zeros(len(tokens), bool)
    for level, target in zip(levels, targets):
        rates[target[level] == 0] = 0
        # Pin levels that need all their tokens, or their factors would slowly diverge.
        fully_sampled |= (target >= np.bincount(level, tokens, len(target)))[level]
    min_rates = (fully_sampled & (rates > 0)).astype(float)
    for _ in range(MAX_ITERATIONS):
        max_error = 0.0
        for level, target in zip(levels[::-1], targets[::-1]):
            expected = np.bincount(
                level, tokens * np.clip(rates, min_rates, 1), len(target)
            )
            factors = np.divide(
                target, expected, out=np.ones(len(target)), where=expected > 0
            )
            rates = np.where(rates > 0, np.clip(rates * factors[level], 1e-12, 1e3), 0)
            max_error = max(max_error, np.abs(factors - 1).max(initial=0))
        if max_error < TOLERANCE:
            break
    return np.clip(rates, min_rates, 1)


class Mixture:
    """Sampling probabilities that select `token_share` of a corpus's tokens in the target mix.

    Null is a regular level. Null or negative token counts are treated as 0. Such documents,
    including null and empty texts, use their cell's probability, which is 0 if any of its levels
    has no tokens. The random draw depends only on seed, id and text, so duplicate rows are kept or
    dropped together. Other columns are ignored, and empty input yields empty output. Raises
    ValueError if there are more than MAX_CELLS cells.
    """

    def __init__(
        self,
        documents: DataFrame,
        marginals: Mapping[str, Marginal],
        tokens: Column,
        token_share: float = 0.5,
    ) -> None:
        if not marginals or not 0 < token_share <= 1:
            raise ValueError("a mixture needs a marginal and a token share in (0, 1]")
        self.marginals = marginals
        self.tokens = greatest(tokens.cast("bigint"), lit(0)).alias("n_tokens")
        tokens_df = documents.select(self._cell(), self.tokens)
        totals = tokens_df.groupBy("cell").sum("n_tokens").take(MAX_CELLS + 1)
        if len(totals) > MAX_CELLS:
            raise ValueError(
                f"the marginals make more than {MAX_CELLS} cells; pool some levels"
            )
        totals.sort(key=lambda row: [(level is None, level) for level in row.cell])
        self.cells = [row.cell for row in totals]
        self.cell_tokens = np.array([total for _, total in totals], float)

        self.names, self.levels, weights = [], [], []
        eligible_tokens = self.cell_tokens.copy()
        for dim, marginal in enumerate(marginals.values()):
            codes: dict[str | None, int] = {}
            level = np.array(
                [codes.setdefault(c[dim], len(codes)) for c in self.cells], int
            )
            self.names.append(list(codes))
            self.levels.append(level)
            weights.append(
                marginal.weigh(list(codes), np.bincount(level, self.cell_tokens))
            )
            eligible_tokens[weights[-1][level] == 0] = 0
        budget = min(token_share * self.cell_tokens.sum(), eligible_tokens.sum())
        self.targets = [
            allocate_token_budget(weight, np.bincount(level, eligible_tokens), budget)
            for level, weight in zip(self.levels, weights)
        ]
        self.probabilities = rake(eligible_tokens, self.levels, self.targets)

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the available, target and expected token counts for each level."""
        columns = {"dimension": "string", "level": "string"}
        columns |= dict.fromkeys(("available", "target", "expected"), "double")
        rows = []
        for dim, names, level, target in zip(
            self.marginals, self.names, self.levels, self.targets
        ):
            available = np.bincount(level, self.cell_tokens)
            expected = np.bincount(level, self.cell_tokens * self.probabilities)
            rows += [
                (dim, *values) for values in zip(names, available, target, expected)
            ]
        return create_small_df(
            spark, (dict(zip(columns, row)) for row in rows), columns
        )

    def decisions(
        self,
        documents: DataFrame,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return each row's doc_id, levels, n_tokens, probability, and whether it is `sampled`."""
        output_cols = (column(id_col).alias("doc_id"), self.tokens)
        levels = (
            col("cell")[dim].alias(name) for dim, name in enumerate(self.marginals)
        )
        flagged_df = self._drawn(documents, output_cols, seed, id_col, text_col)
        return flagged_df.select(
            "doc_id", *levels, "n_tokens", "probability", "sampled"
        )

    def sample(
        self,
        documents: DataFrame,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return the sampled rows with their original columns."""
        flagged_df = self._drawn(documents, [row_struct()], seed, id_col, text_col)
        return flagged_df.filter("sampled").select("row.*")

    def _cell(self) -> Column:
        levels = (marginal.level.cast("string") for marginal in self.marginals.values())
        return array(*levels).alias("cell")

    def _drawn(
        self,
        documents: DataFrame,
        output_cols: Sequence[Column],
        seed: int,
        id_col: str,
        text_col: str,
    ) -> DataFrame:
        rows = [
            {"cell": c, "probability": p}
            for c, p in zip(self.cells, self.probabilities)
        ]
        columns = {"cell": "array<string>", "probability": "double"}
        rates_df = broadcast(create_small_df(documents.sparkSession, rows, columns))
        draw = deterministic_uniform(lit(seed), column(id_col), column(text_col)).alias(
            "draw"
        )
        joined_df = documents.select(*output_cols, self._cell(), draw).join(
            rates_df, "cell", "left"
        )
        joined_df = joined_df.fillna(0.0, ["probability"])
        return joined_df.withColumn("sampled", col("draw") < col("probability"))
