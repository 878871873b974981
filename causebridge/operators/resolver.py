"""Build and audit the resolver, a lookup table with one row per key of the ordered dictionary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from causebridge.errors import InvalidDataError
from causebridge.functions.columns import true_condition_names
from causebridge.functions.lines import has_key, is_clinical, is_subtotal
from causebridge.operators.classification import deduplicate_codes
from causebridge.operators.keys import with_key
from causebridge.operators.ordering import first_per_group
from causebridge.schema import (
    ADMINISTRATIVE_CODE,
    AGGREGATED,
    BREAK_RISK,
    CHAPTER,
    CHAPTER_NAME,
    CLINICAL_GROUP,
    CODE,
    CODE_TITLE,
    ENTRY_MAPPING_COLUMNS,
    EXACT,
    HIGH_RISK,
    KEY,
    LOW_RISK,
    MANAGEMENT_GROUP,
    NO_CHAPTER,
    PRECISION,
    PROXY,
    RESOLVER_COLUMNS,
    SERIES_BREAK_CODES,
    STEM_CODE,
    SUBTOTAL_CHAPTERS,
)

CODES_OUTSIDE_MASTER = (ADMINISTRATIVE_CODE, *SUBTOTAL_CHAPTERS)


def precision_level() -> Column:
    """Classify how closely an entry's code fits its label. Subtotal overrides residual."""
    return (
        F.when(F.col("es_total"), AGGREGATED)
        .when(F.col("es_residual"), PROXY)
        .otherwise(EXACT)
    )


def break_risk(break_codes: Sequence[str] = SERIES_BREAK_CODES) -> Column:
    """Return high risk for causes that change chapter, which distorts per-chapter time series."""
    return F.when(F.col(CODE).isin(list(break_codes)), HIGH_RISK).otherwise(LOW_RISK)


def with_break_risk(entries: DataFrame, break_codes: Sequence[str]) -> DataFrame:
    """Add each entry's ``break_risk``, keeping any existing value, such as one from a migration."""
    existing = [BREAK_RISK] if BREAK_RISK in entries.columns else []
    return entries.withColumn(
        BREAK_RISK, F.coalesce(*existing, break_risk(break_codes))
    )


def with_entry_keys(dictionary: DataFrame) -> DataFrame:
    """Add the join key derived from each dictionary entry's label."""
    return with_key(dictionary, "glosa_original")


def deduplicate_entries(dictionary: DataFrame) -> DataFrame:
    """Keep the first entry for each non-empty key, even if later entries conflict with it."""
    return first_per_group(
        with_entry_keys(dictionary).filter(has_key()), [KEY], "orden"
    )


def with_master_columns(
    entries: DataFrame, master: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join ``columns`` from the master on the exact code; unmatched entries get nulls."""
    lookup = deduplicate_codes(master).select(F.col(STEM_CODE).alias(CODE), *columns)
    return entries.join(lookup, CODE, "left")


def with_official_names(entries: DataFrame, master: DataFrame) -> DataFrame:
    """Add each code's title and chapter name, defaulting to the clinical group and a dash."""
    enriched = with_master_columns(entries, master, CHAPTER_NAME, "descripcion")
    return enriched.withColumns(
        {
            CHAPTER_NAME: F.coalesce(CHAPTER_NAME, F.lit(NO_CHAPTER)),
            CODE_TITLE: F.coalesce("descripcion", CLINICAL_GROUP),
        }
    ).drop("descripcion")


def build_resolver(
    dictionary: DataFrame,
    master: DataFrame | None = None,
    break_codes: Sequence[str] = SERIES_BREAK_CODES,
) -> DataFrame:
    """Build a lookup table of each key's code, groups, flags, precision and break risk.

    Official names are added only if ``master`` is given, as most reports do not need them. The
    retained entry's ``orden`` and any extra dictionary columns come last.
    """
    entries = deduplicate_entries(dictionary).withColumn(PRECISION, precision_level())
    resolver = with_break_risk(entries, break_codes)
    if master is not None:
        resolver = with_official_names(resolver, master)
    standard_columns = [name for name in RESOLVER_COLUMNS if name in resolver.columns]
    return resolver.select(*standard_columns, *resolver.drop(*standard_columns).columns)


def validate_entries(dictionary: DataFrame) -> None:
    """Raise unless every entry has a unique ``orden``, a code, both groups and both flags."""
    incomplete = F.greatest(
        *(F.col(name).isNull() for name in ("orden", *ENTRY_MAPPING_COLUMNS))
    )
    by_position = dictionary.groupBy("orden").agg(
        ((F.count("*") > 1) | F.max(incomplete)).alias("bad")
    )
    if invalid := by_position.filter("bad").first():
        raise InvalidDataError(
            f"dictionary entry {invalid['orden']} is repeated or has an empty cell"
        )


def validate_unique_keys(resolver: DataFrame) -> None:
    """Raise on duplicate keys, which would silently fan out matching records in a join."""
    duplicate = resolver.groupBy(KEY).count().filter(F.col("count") > 1).first()
    if duplicate:
        raise InvalidDataError(
            f"the resolver has {duplicate['count']} rows for {duplicate[KEY]!r}"
        )


def resolver_metrics() -> list[Column]:
    """Return aggregates counting all keys, keys per precision level and high break-risk keys."""
    conditions = {
        "n_keys": F.lit(True),
        "n_exactos": F.col(PRECISION) == EXACT,
        "n_agregados": F.col(PRECISION) == AGGREGATED,
        "n_proxy": F.col(PRECISION) == PROXY,
        "n_riesgo": F.col(BREAK_RISK) == HIGH_RISK,
    }
    return [
        F.count(F.when(condition, 1)).alias(name)
        for name, condition in conditions.items()
    ]


def profile_resolver(resolver: DataFrame) -> DataFrame:
    """Compute ``resolver_metrics`` as a single row."""
    return resolver.agg(*resolver_metrics())


def ignored_entries(dictionary: DataFrame) -> DataFrame:
    """Return entries dropped from the resolver, flagging conflicts with the retained entry."""
    entry = F.struct("orden", F.struct(*ENTRY_MAPPING_COLUMNS).alias("meaning"))
    first_entry = F.first("entry").over(Window.partitionBy(KEY).orderBy("orden"))
    return (
        with_entry_keys(dictionary)
        .withColumn("entry", entry)
        .withColumn("kept", F.when(has_key(), first_entry))
        .filter(~F.equal_null("orden", "kept.orden"))
        .select(
            "orden",
            "glosa_original",
            KEY,
            F.when(has_key(), "duplicate").otherwise("empty_key").alias("reason"),
            F.col("kept.orden").alias("kept_orden"),
            (F.col("entry.meaning") != F.col("kept.meaning")).alias("conflicts"),
        )
    )


def unresolved_codes(
    resolver: DataFrame, master: DataFrame, exempt: Sequence[str] = CODES_OUTSIDE_MASTER
) -> DataFrame:
    """Return the resolver entries whose code is neither in the master nor ``exempt``."""
    return (
        resolver.filter(~F.col(CODE).isin(list(exempt)))
        .join(master.select(F.col(STEM_CODE).alias(CODE)), CODE, "left_anti")
        .select("glosa_original", CODE)
    )


def find_entries_sharing_code(resolver: DataFrame) -> DataFrame:
    """Return the clinical entries that share their code with another clinical entry."""
    entries_per_code = F.count("*").over(Window.partitionBy(CODE))
    clinical = resolver.filter(is_clinical()).withColumn("wordings", entries_per_code)
    return clinical.filter(F.col("wordings") > 1).drop("wordings")


def with_old_chapter(resolver: DataFrame) -> DataFrame:
    """Add each entry's chapter on the form: the first subtotal code of its management group."""
    first_subtotal = F.min_by(CODE, F.when(is_subtotal(), F.col("orden")))
    window = Window.partitionBy(MANAGEMENT_GROUP)
    return resolver.withColumn("old_chapter", first_subtotal.over(window))


def audit_against_master(resolver: DataFrame, master: DataFrame) -> DataFrame:
    """Return one row per key and manually set flag that conflicts with the classification."""
    official = F.struct(CHAPTER, "es_hoja", "es_residual").alias("official")
    findings = {
        "exact_without_stem": (F.col(PRECISION) == EXACT) & F.col("official").isNull(),
        "not_leaf": ~F.col("official.es_hoja"),
        "residual_mismatch": F.col("official.es_residual") != F.col("es_residual"),
        "unflagged_break": (F.col(BREAK_RISK) == LOW_RISK)
        & (F.col("official")[CHAPTER] != F.col("old_chapter")),
    }
    return with_master_columns(with_old_chapter(resolver), master, official).select(
        KEY, F.explode(true_condition_names(findings)).alias("finding"), CODE
    )
