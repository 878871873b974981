"""Label usage reports for dictionary maintainers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from causebridge.functions.columns import (
    evaluate_once,
    most_frequent,
    true_condition_names,
    present,
    sum_or_zero,
    sum_columns,
)
from causebridge.functions.dates import STUDY_PERIOD, StudyPeriod, care_year
from causebridge.functions.lines import has_key, is_mapped
from causebridge.functions.text import (
    NORMALIZATION_STEPS,
    normalize_label,
    old_code_mentions,
    strip_embedded_code,
)
from causebridge.operators.curation import coded, aggregate_by_label
from causebridge.operators.joins import lookup_join
from causebridge.operators.keys import label_keys, spelling_counts
from causebridge.operators.ordering import with_running_totals
from causebridge.schema import ARRIVAL, CARE_DATE, CODE, COUNT, FACILITY, KEY, LABEL
from causebridge.sources.scratch import materialize


def trace_normalization(records: DataFrame) -> DataFrame:
    """Return each non-null spelling as ``text_0``, with its text after step n as ``text_n``."""
    trace = spelling_counts(records.filter(present(LABEL))).withColumnRenamed(
        LABEL, "text_0"
    )
    for step_no, step in enumerate(NORMALIZATION_STEPS, 1):
        trace = trace.withColumn(f"text_{step_no}", step(f"text_{step_no - 1}"))
    return trace


def measure_step_effects(records: DataFrame, resolver: DataFrame) -> DataFrame:
    """Count each normalisation step's changes and the matches that would be lost without it."""
    num_steps = len(NORMALIZATION_STEPS)
    ablations = [
        F.struct(
            F.lit(step_no).alias("step"),
            (F.col(f"text_{step_no}") != F.col(f"text_{step_no - 1}")).alias("changed"),
            F.when(
                F.col(f"text_{step_no}") != F.col(f"text_{step_no - 1}"),
                normalize_label(f"text_{step_no - 1}", NORMALIZATION_STEPS[step_no:]),
            ).alias("key_without"),
        )
        for step_no in range(1, num_steps + 1)
    ]
    ablation_lookup = resolver.select(
        F.col(KEY).alias("key_without"), F.lit(True).alias("survives")
    )
    changes = (
        trace_normalization(records)
        .select(
            "records",
            F.col(f"text_{num_steps}").alias(KEY),
            F.inline(F.array(*ablations)),
        )
        .filter("changed")
    )
    matched = lookup_join(changes, resolver.select(KEY, CODE), [KEY])
    effects = (
        lookup_join(matched, ablation_lookup, ["key_without"])
        .groupBy("step")
        .agg(
            F.sum("records").alias("records_changed"),
            F.count("*").alias("spellings_changed"),
            sum_or_zero("records", is_mapped() & F.col("survives").isNull()).alias(
                "records_lost"
            ),
        )
    )
    step_ids = records.sparkSession.range(1, num_steps + 1, numPartitions=1)
    all_steps = step_ids.select(F.col("id").cast("int").alias("step"))
    return all_steps.join(effects, "step", "left").fillna(0)


def find_fragile_labels(records: DataFrame) -> DataFrame:
    """Find spellings that normalisation empties, truncates mid-word or only partially cleans."""
    steps_before_strip = NORMALIZATION_STEPS[
        : NORMALIZATION_STEPS.index(strip_embedded_code)
    ]
    # Take the last character kept by truncation, if any, and the first character removed.
    padded = F.concat(F.lit(" "), "uncut")
    boundary_chars = F.substr(
        padded, F.length(strip_embedded_code("uncut")) + 1, F.lit(2)
    )
    flags = {
        "erased": F.col(LABEL).rlike("[A-Za-z0-9]") & ~has_key(),
        "cut_in_word": boundary_chars.rlike("[A-Za-z][A-Z]"),
        "stray_parenthesis": F.col(KEY).rlike("[()]"),
        "unstable": normalize_label(KEY) != F.col(KEY),
    }
    flags_struct = evaluate_once(
        F.struct(*(condition.alias(name) for name, condition in flags.items()))
    )
    return (
        label_keys(records.filter(present(LABEL)))
        .withColumn("uncut", normalize_label(LABEL, steps_before_strip))
        .select(LABEL, KEY, "records", flags_struct.alias("flags"))
        .select(LABEL, KEY, "records", "flags.*")
        .filter(F.greatest(*flags))
    )


def rank_unmapped_labels(records: DataFrame, resolver: DataFrame) -> DataFrame:
    """Rank unmapped keys by record count, with the cumulative coverage if they were added."""
    unmapped_counts = materialize(
        coded(records, resolver)
        .filter(~is_mapped())
        .groupBy(KEY, LABEL, FACILITY)
        .count()
    )
    candidates = unmapped_counts.filter(has_key())
    facility_counts = candidates.groupBy(KEY).agg(
        F.count_distinct(FACILITY).alias("facilities")
    )
    record_counts = (
        candidates.groupBy(KEY, LABEL)
        .agg(F.sum("count").alias("records"))
        .groupBy(KEY)
        .agg(
            *sum_columns("records"),
            most_frequent(F.col(LABEL), F.col("records")).alias("example"),
        )
    )
    ranked = with_running_totals(
        record_counts.join(facility_counts, KEY),
        [F.desc("records"), KEY],
        {"priority": F.lit(1), "recovered": F.col("records")},
    )
    total_count = records.agg(F.count("*")).scalar()
    mapped_count = total_count - unmapped_counts.agg(F.sum("count")).scalar()
    coverage = F.try_divide(mapped_count + F.col("recovered"), total_count).alias(
        "coverage_if_added"
    )
    return ranked.select(KEY, "records", "facilities", "example", "priority", coverage)


def label_variants(records: DataFrame, resolver: DataFrame) -> DataFrame:
    """Return every mapped spelling with its key, code, usage counts and date range."""
    spellings = aggregate_by_label(
        records,
        resolver.select(KEY, CODE),
        facilities=F.count_distinct(FACILITY),
        first_date=F.min(CARE_DATE),
        last_date=F.max(CARE_DATE),
    )
    # A key can have any number of spellings, so join its total instead of using a window.
    mapped = materialize(spellings.filter(is_mapped()))
    totals = mapped.groupBy(KEY).agg(F.sum("records").alias("key_records"))
    share = F.try_divide("records", "key_records").alias("share_of_key")
    return lookup_join(mapped, totals, [KEY]).select(
        LABEL, KEY, CODE, "records", "facilities", "first_date", "last_date", share
    )


def count_dictionary_usage(records: DataFrame, resolver: DataFrame) -> DataFrame:
    """Return usage counts per resolver key, with zeros for keys that match no record."""
    usage = (
        aggregate_by_label(
            records, resolver, visits=sum_or_zero(COUNT), last_received=F.max(ARRIVAL)
        )
        .filter(is_mapped())
        .groupBy(KEY)
        .agg(
            *sum_columns("records", "visits"),
            F.count("*").alias("n_spellings"),
            F.max("last_received").alias("last_received"),
        )
    )
    entries = resolver.select(KEY, "orden", CODE)
    return entries.join(usage, KEY, "left").fillna(
        0, ["records", "visits", "n_spellings"]
    )


def detect_label_drift(
    records: DataFrame, resolver: DataFrame, period: StudyPeriod = STUDY_PERIOD
) -> DataFrame:
    """Find keys that appear on or disappear from the forms between consecutive years."""
    yearly_counts = (
        aggregate_by_label(
            records.filter(period.covers_record()), resolver, care_year()
        )
        .filter(has_key())
        .groupBy(KEY, CODE, "year")
        .agg(*sum_columns("records"))
    )
    year = F.col("year")
    key_window = Window.partitionBy(KEY).orderBy("year")
    changes = {
        "appeared": (year > period.first_year) & ~F.equal_null("before", year - 1),
        "vanished": (year < period.last_year) & ~F.equal_null("after", year + 1),
    }
    return (
        yearly_counts.withColumn("before", F.lag(year).over(key_window))
        .withColumn("after", F.lead(year).over(key_window))
        .withColumn("change", F.explode(true_condition_names(changes)))
        .withColumn(
            "year", F.when(F.col("change") == "vanished", year + 1).otherwise(year)
        )
        .select(KEY, "year", "change", "records", CODE)
    )


def build_legacy_code_crosswalk(records: DataFrame, resolver: DataFrame) -> DataFrame:
    """Map ICD-10 codes embedded in labels to ICD-11 codes, with record counts and shares."""
    pairs = (
        aggregate_by_label(records, resolver)
        .filter(is_mapped())
        .select(
            F.explode(old_code_mentions(LABEL)).alias("legacy_code"), CODE, "records"
        )
        .groupBy("legacy_code", CODE)
        .agg(*sum_columns("records"))
    )
    total_mentions = F.sum("records").over(Window.partitionBy("legacy_code"))
    return pairs.withColumn("share", F.try_divide("records", total_mentions))
