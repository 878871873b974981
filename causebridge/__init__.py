"""Map free-text cause labels in emergency-care records to ICD-11 codes with Spark."""

from causebridge.functions.text import normalize_label
from causebridge.operators.classification import build_master
from causebridge.operators.coverage import coverage, coverage_by_precision
from causebridge.operators.curation import clinical_only, curate
from causebridge.operators.resolver import build_resolver
from causebridge.plans.build import (
    curate_stage,
    master_stage,
    resolver_stage,
    run_build,
)
from causebridge.plans.warehouse import Warehouse
from causebridge.sources.dictionary import bundled_dictionary

__all__ = [
    "Warehouse",
    "build_master",
    "build_resolver",
    "bundled_dictionary",
    "clinical_only",
    "coverage",
    "coverage_by_precision",
    "curate",
    "curate_stage",
    "master_stage",
    "normalize_label",
    "resolver_stage",
    "run_build",
]
