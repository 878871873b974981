"""Allow or block URLs using explicit rules, falling back to a trained classifier.

The classifier is logistic regression on hashed character n-grams of the host and path. Gradients
are computed as Spark aggregates, and the weights are embedded in the plan as a fixed-size literal.
Inference is therefore a single projection of DataFrame functions, with no join or shuffle.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from causebridge.llm.columns import nested_literal
from causebridge.llm.storage import materialize
from causebridge.sources.scratch import scratch_scope

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_FIELDS = ("host", "path")
_NGRAM_LENGTHS = (3, 4, 5)
_NUM_BUCKETS = 2**15
# Indices of the bias and loss, which follow the feature buckets in the aggregated vector.
_BIAS, _LOSS = _NUM_BUCKETS, _NUM_BUCKETS + 1
_RULES_SCHEMA = "array<struct<verdict: string, host: string, path: string>>"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression parameters: one weight per n-gram hash bucket, plus the ``bias``."""

    weights: list[float]
    bias: float


def fit_url_model(
    labelled_df: DataFrame,
    max_examples: int = 100_000,
    l2_penalty: float = 1e-5,
    num_passes: int = 16,
) -> UrlModel:
    """Train on at most ``max_examples`` distinct rows of ``url`` and boolean ``blocked``.

    Rows with a null in either column are dropped. With no training rows, the model allows all URLs.
    """
    distinct_df = (
        labelled_df.select("url", F.col("blocked").cast("double")).dropna().distinct()
    )
    sample_df = distinct_df.orderBy(F.xxhash64("url"), "url", "blocked").limit(
        max_examples
    )
    with scratch_scope():
        train_df = materialize(_with_features(_with_host_and_path(sample_df)))
        num_examples = train_df.count()
        initial_params = np.zeros(_NUM_BUCKETS + 1)
        if not num_examples:
            return _model(initial_params)
        # Precondition by curvature so that rare and common features converge at similar rates.
        squared_terms = [
            (F.col(f"{field}_buckets"), _l2_scale(field) ** 2) for field in _FIELDS
        ]
        curvature = _cell_sums(
            train_df, [*squared_terms, (F.lit([_BIAS]), F.lit(1.0))]
        )[:_LOSS]
        preconditioner = (curvature / num_examples / 4 + l2_penalty) ** -0.5

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            means = (
                _gradient_and_loss(train_df, _model(params * preconditioner))
                / num_examples
            )
            penalised_weights = np.append((params * preconditioner)[:_BIAS], 0)
            loss = means[_LOSS] + l2_penalty / 2 * penalised_weights @ penalised_weights
            return (
                loss,
                (means[:_LOSS] + l2_penalty * penalised_weights) * preconditioner,
            )

        return _model(
            _minimize_lbfgs(objective, initial_params, num_passes) * preconditioner
        )


def classify_urls(
    pages_df: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Return each row as a ``row`` struct with ``host, path, rule, verdict, block_probability``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. The longest matching rule applies, with
    ties broken by rule order. If no rule matches, ``rule`` is null and the URL is blocked when its
    probability exceeds 0.5. Duplicate rows get the same result, and empty input yields empty output.
    """
    host = F.col("host")
    path = F.col("path")
    rule = F.col("rule")

    def matches_url(candidate: Column) -> Column:
        is_subdomain = host.endswith(F.concat(F.lit("."), candidate.host))
        return ((host == candidate.host) | is_subdomain) & path.startswith(
            candidate.path
        )

    sorted_rules = sorted(rules, key=lambda r: -len(r.host + r.path))
    matching_rules = F.filter(
        nested_literal([asdict(r) for r in sorted_rules], _RULES_SCHEMA), matches_url
    )
    features_df = _with_features(
        _with_host_and_path(pages_df.select(F.struct("*").alias("row"), "url"))
    )
    scored_df = features_df.withColumns(
        {"rule": F.get(matching_rules, 0), "margin": _margin(model)}
    )
    prediction = F.when(F.col("margin") > 0, BLOCK).otherwise(ALLOW)
    return scored_df.select(
        "row",
        "host",
        "path",
        F.concat(rule.host, rule.path).alias("rule"),
        F.coalesce(rule.verdict, prediction).alias("verdict"),
        _sigmoid(F.col("margin")).alias("block_probability"),
    )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    lowercase_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return df.withColumns({"host": lowercase_host, "path": path})


def _with_features(df: DataFrame) -> DataFrame:
    """Add the distinct n-gram hash buckets of each field, padded with start and end markers."""

    def hash_ngrams(field: str) -> Column:
        padded = F.concat(F.lit("^"), F.lower(field), F.lit("$"))
        patterns = [F.lit(f"(?s)(?=(.{{{length}}}))") for length in _NGRAM_LENGTHS]
        ngrams = F.concat(
            *(F.regexp_extract_all(padded, pattern) for pattern in patterns)
        )
        return F.array_distinct(
            F.transform(
                ngrams,
                lambda ngram: F.pmod(F.hash(F.lit(field), ngram), F.lit(_NUM_BUCKETS)),
            )
        )

    return df.withColumns({f"{field}_buckets": hash_ngrams(field) for field in _FIELDS})


def _l2_scale(field: str) -> Column:
    """Return a field's L2 normalization factor, so that a long path does not outweigh the host."""
    return 1 / F.sqrt(F.greatest(F.size(f"{field}_buckets"), F.lit(1)))


def _margin(model: UrlModel) -> Column:
    weights = nested_literal(model.weights, "array<double>")
    margin = F.lit(model.bias)
    for field in _FIELDS:
        weight_sum = F.aggregate(
            f"{field}_buckets", F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        margin += weight_sum * _l2_scale(field)
    return margin


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def _model(params: np.ndarray) -> UrlModel:
    return UrlModel(params[:_BIAS].round(4).tolist(), round(float(params[_BIAS]), 4))


def _gradient_and_loss(train_df: DataFrame, model: UrlModel) -> np.ndarray:
    """Return a vector of the bucket gradients, bias gradient and loss, summed over all examples."""
    margin, label = F.col("margin"), F.col("blocked")
    error = _sigmoid(margin) - label
    loss = (
        F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))) - label * margin
    )
    terms = [(F.col(f"{field}_buckets"), error * _l2_scale(field)) for field in _FIELDS]
    terms += [(F.lit([_BIAS]), error), (F.lit([_LOSS]), loss)]
    return _cell_sums(train_df.withColumn("margin", _margin(model)), terms)


def _cell_sums(
    train_df: DataFrame, terms: Sequence[tuple[Column, Column]]
) -> np.ndarray:
    """Scatter-add the ``(indices, value)`` terms of all examples into a dense vector."""
    term_array = F.array(
        *(
            F.struct(indices.alias("cells"), value.alias("value"))
            for indices, value in terms
        )
    )
    cells_df = train_df.select(F.inline(term_array)).select(
        F.explode("cells").alias("cell"), "value"
    )
    return np.bincount(
        *zip(*cells_df.groupBy("cell").sum("value").collect()), minlength=_LOSS + 1
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    num_passes: int,
) -> np.ndarray:
    """Run L-BFGS for ``num_passes`` evaluations, halving any step that does not reduce the loss."""
    (loss, gradient), history, step_size = objective(params), [], 1.0
    for _ in range(num_passes - 1):
        step = -step_size * _newton_direction(gradient, history)
        new_loss, new_gradient = objective(params + step)
        if new_loss >= loss:
            step_size /= 2
            continue
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
        step_size = 1.0
    return params


def _newton_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, ...]]
) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    for step, gradient_delta in history[-1:]:
        direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
