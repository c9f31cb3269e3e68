"""Every job that has reference SQL returns the same rows as it, on the regular and odd tables."""

import pytest

from splitfeed import queries as q
from splitfeed import reference_sql
from tests.compare import assert_same

JSON_COLUMNS = {
    "wide_view": ("department",),
    "wide_view_custom": ("department",),
    "json_fragment_field": ("department",),
    "left_join_details": ("value",),
    "unreachable_details": ("value",),
    "decode_envelopes": ("doc",),
    "decode_documents": ("doc",),
    "unpivot_detail_rows": ("value",),
    "append_details": ("value",),
    "current_details": ("value",),
    "compact_details": ("value",),
    "cdc_wide_view": ("department",),
    "cdc_wide_view_current": ("department",),
    "coercion_anomalies": ("raw_value",),
    "json_load_export": ("line",),
    "split_dynamic_fields": ("fields",),
    "promote_field": ("workInfo",),
    "document_versions": ("fields",),
    "document_profile": ("department",),
    "field_value_history": ("value", "prev_value"),
}


@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(q, name)(spark, folder)
    assert_same(df, folder, reference_sql.ALL[name], JSON_COLUMNS.get(name, ()))
