"""CSV round trips with text that must survive unchanged."""

import pytest

from fieldvisits import jobs, schemas

# Made-up master rows with commas, quotes, padding, Unicode, empty text and nulls.
ROWS = [
    (1, 'Café "Ño", Ltd   ', "1,234 cs", "Town  FL", "", "OFF PREMISE", None),
    (2, "  padded  ", None, None, "CHAIN, INC", "ON PREMISE", "BAR/TAVERN"),
    (None, "", "", "x", None, "OTHER", "  "),
    (4, "NA", '"NA"', ",", '"', "NA,NA", '","'),
]


def test_labelled_outlet_report_reads_back_unchanged(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    report = jobs.outlet_report(spark, folder)
    back = jobs.outlet_report_csv(spark, folder)
    assert back.columns == [schemas.OUTLET_REPORT_LABELS[c] for c in report.columns]
    assert [f.dataType for f in back.schema] == [
        f.dataType for f in report.schema
    ]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, report.collect()), key=str)


def test_labelled_time_share_report_reads_back_unchanged(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    report = jobs.visit_time_share_report(spark, folder)
    back = jobs.visit_time_share_csv(spark, folder)
    assert back.columns == [schemas.TIME_SHARE_LABELS[c] for c in report.columns]
    assert [f.dataType for f in back.schema] == [f.dataType for f in report.schema]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, report.collect()), key=str)
