"""Each job with reference SQL returns exactly the rows its SQL states."""

import pytest

from codegraph.plans import log, scan, store
from codegraph.streaming import ingest
from tests import compare

CASES = {
    "exclusion_flags": (scan.exclusion_flags, scan.EXCLUSION_FLAGS_SQL),
    "file_fingerprints": (scan.file_fingerprints, scan.FILE_FINGERPRINTS_SQL),
    "scan_and_fingerprint": (scan.scan_and_fingerprint, scan.MANIFEST_SQL),
    "first_n_files": (scan.first_n_files, scan.FIRST_N_FILES_SQL),
    "discovery_totals": (scan.discovery_totals, scan.DISCOVERY_TOTALS_SQL),
    "files_per_top_dir": (scan.files_per_top_dir, scan.FILES_PER_TOP_DIR_SQL),
    "select_reparse_paths": (scan.select_reparse_paths, scan.SELECT_REPARSE_PATHS_SQL),
    "unknown_reparse_paths": (scan.unknown_reparse_paths, scan.UNKNOWN_REPARSE_PATHS_SQL),
    "detect_file_changes": (scan.detect_file_changes, scan.DETECT_FILE_CHANGES_SQL),
    "validate_events": (log.validate_events, log.VALIDATE_EVENTS_SQL),
    "dead_letters": (log.dead_letters, log.DEAD_LETTERS_SQL),
    "decode_node_events": (log.decode_node_events, log.DECODE_NODE_EVENTS_SQL),
    "decode_edge_events": (log.decode_edge_events, log.DECODE_EDGE_EVENTS_SQL),
    "decode_error_events": (log.decode_error_events, log.DECODE_ERROR_EVENTS_SQL),
    "latest_per_key": (log.latest_per_key, log.LATEST_PER_KEY_SQL),
    "error_retention": (log.error_retention, log.ERROR_RETENTION_SQL),
    "compact_and_retain_log": (log.compact_and_retain_log, log.COMPACT_AND_RETAIN_LOG_SQL),
    "event_counts_by_kind": (log.event_counts_by_kind, log.EVENT_COUNTS_BY_KIND_SQL),
    "event_counts_per_file": (log.event_counts_per_file, log.EVENT_COUNTS_PER_FILE_SQL),
    "duplicate_keys": (log.duplicate_keys, log.DUPLICATE_KEYS_SQL),
    "duplicate_key_count": (log.duplicate_key_count, log.DUPLICATE_KEY_COUNT_SQL),
    "node_state": (store.node_state, store.NODE_STATE_SQL),
    "ingest_edge_stream": (ingest.ingest_edge_stream, store.INGEST_EDGE_STREAM_SQL),
    "ingest_node_stream": (ingest.ingest_node_stream, store.INGEST_NODE_STREAM_SQL),
    "placeholder_nodes": (store.placeholder_nodes, store.PLACEHOLDER_NODES_SQL),
    "store_totals": (store.store_totals, store.STORE_TOTALS_SQL),
    "edge_type_breakdown": (store.edge_type_breakdown, store.EDGE_TYPE_BREAKDOWN_SQL),
    "per_file_counts": (store.per_file_counts, store.PER_FILE_COUNTS_SQL),
    "triplets": (store.triplets, store.TRIPLETS_SQL),
    "edges_of_kind": (store.edges_of_kind, store.EDGES_OF_KIND_SQL),
    "metadata_lookup": (store.metadata_lookup, store.METADATA_LOOKUP_SQL),
    "stale_elements": (store.stale_elements, store.STALE_ELEMENTS_SQL),
    "edge_sweep": (store.edge_sweep, store.EDGE_SWEEP_SQL),
    "generation_sweep": (store.generation_sweep, store.GENERATION_SWEEP_SQL),
    "sweep_report": (store.sweep_report, store.SWEEP_REPORT_SQL),
    "generation_completeness": (store.generation_completeness, store.GENERATION_COMPLETENESS_SQL),
    "files_failing_latest": (store.files_failing_latest, store.FILES_FAILING_LATEST_SQL),
    "generation_history": (store.generation_history, store.GENERATION_HISTORY_SQL),
    "graph_diff": (store.graph_diff, store.GRAPH_DIFF_SQL),
    "replay_verdict": (store.replay_verdict, store.REPLAY_VERDICT_SQL),
    "removed_file_cleanup": (store.removed_file_cleanup, store.REMOVED_FILE_CLEANUP_SQL),
}


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return compare.duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return compare.duck(odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, duck_sf001, name):
    job, sql = CASES[name]
    a = compare.rows_of_spark(job(spark, sf001))
    b = compare.rows_of_sql(duck_sf001, sql)
    assert a == b, compare.diff(a, b)


@pytest.mark.parametrize("name", ["validate_events", "dead_letters", "duplicate_keys", "node_state", "ingest_node_stream",
                                  "generation_sweep", "generation_history", "files_failing_latest", "replay_verdict", "exclusion_flags"])
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, name):
    job, sql = CASES[name]
    a = compare.rows_of_spark(job(spark, odd))
    b = compare.rows_of_sql(duck_odd, sql)
    assert a == b, compare.diff(a, b)
