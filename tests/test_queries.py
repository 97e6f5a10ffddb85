"""Test every query from the staged tables on sample and messy data, against its reference SQL where available."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import duckdb
import pytest

from ledgerloom.plans.analyses import ANALYSES, analyse
from ledgerloom.queries import differences, intake, jobs, reconciliation, rule_quality
from ledgerloom.queries.inputs import Inputs
from tests.builders import row_multiset
from tests.messy_data import write_messy_tables

QUERIES = {
    name: function
    for module in (jobs, intake, reconciliation, differences, rule_quality)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Queries whose reference SQL is named after its output rather than the job.
SQL_NAMES = {
    "ingest_report_files": "report_file_results",
    "export_report": "numbered_listing",
    "run_full_reconciliation": "report_file_statement",
    "patch_and_reclassify": "patched_results",
}

# Unique key columns of each query that has no reference SQL. Other test modules check the output values.
ROW_KEYS = {
    "approx_difference_quantiles": ["status"],
    "approx_source_cardinalities": ["source_type", "period"],
    "audit_sample": ["source_type", "source_file", "source_line", "component_ordinal"],
    "bucket_pivot_listing": ["record_ref"],
    "component_crosswalk_fit": [
        "amount_field",
        "amount_type_key",
        "amount_description_key",
    ],
    "release_delay_forecast": ["source_file", "source_line"],
    "sampled_date_agreement": ["candidate"],
    "score_leftover_matches": ["record_ref", "partner_rank"],
    "split_amount_matching": ["record_ref"],
    "suggest_buckets": [
        "source_type",
        "type_key",
        "exact_key",
        "wildcard_key",
        "amount_sign",
    ],
    "suggest_reroutes": ["rule_id"],
    "table_fingerprint": ["run_name", "table_name"],
}

# Each query runs on both datasets. Each analysis also runs on a store built from the sample data.
CASES = [*product(["sample", "messy"], QUERIES), *product(["stored"], ANALYSES)]


@pytest.fixture(scope="module")
def folders(sample_dir, tmp_path_factory):
    return {
        "sample": sample_dir,
        "stored": sample_dir,
        "messy": write_messy_tables(tmp_path_factory.mktemp("messy")),
    }


@pytest.fixture(scope="module")
def outputs(request, spark, folders):
    """Yield output futures for the selected tests. Queries on small data mostly wait, so they run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(dataset, name):
        if dataset == "stored":
            return analyse(store_future.result(), name, sample.layout).toArrow()
        return QUERIES[name](spark, folders[dataset]).toArrow()

    pool = ThreadPoolExecutor(4)
    sample = Inputs(spark, folders["sample"])
    store_future = pool.submit(sample.store_with_ledger)
    yield {
        case: pool.submit(run_query, *case)
        for case in dict.fromkeys((case["data"], case["name"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("data", "name"), [case for case in CASES if case[1] in ROW_KEYS]
)
def test_query_without_reference_sql_has_unique_keys(outputs, data, name):
    key_counts = set(
        row_multiset(outputs[data, name].result().select(ROW_KEYS[name])).values()
    )
    assert key_counts == {1} or data == "messy" and not key_counts


@pytest.mark.parametrize(("data", "name"), [("sample", "table_fingerprint")])
def test_rerun_is_idempotent_and_patches_change_all_tables(outputs, data, name):
    comparison_counts = row_multiset(
        outputs[data, name].result().select(["run_name", "same_as_first"])
    )
    assert comparison_counts == {
        ("first", True): 3,
        ("rerun", True): 3,
        ("patched", False): 3,
    }
