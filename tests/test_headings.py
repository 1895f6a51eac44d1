"""Field and value synonyms: canonical column names, term linking and the value dictionary."""

import pytest

from lossbook.operators.frames import create_small_df
from lossbook.operators.metric_view import FieldNameError
from lossbook.plans import language
from tests.books import FIVE_POLICY_BOOK, rows
from tests.support import rows_by_key


def test_canonicalizes_column_names_and_preserves_values_for_each_source_type(
    spark, five_policies_dir, tmp_path
):
    values = [("Motor", "12.50", "a, b"), (None, None, None)]
    extract = create_small_df(spark, values, "LOB string, ` EP ` string, `No.` string")
    extract.write.parquet(str(tmp_path / "extract"))
    extract.createOrReplaceTempView("extract")
    (tmp_path / "extract.csv").write_text('LOB, EP ,No.\nMotor,12.50,"a, b"\n,,\n')
    for table in ("extract", str(tmp_path / "extract"), str(tmp_path / "extract.csv")):
        renamed = language.canonical_headings(spark, five_policies_dir, table=table)
        assert renamed.columns == ["line_of_business", "earned_premium", "No."]
        assert set(renamed.collect()) == set(extract.collect())
    country_regions = language.canonical_headings(
        spark, five_policies_dir, table="country_regions"
    )
    assert country_regions.columns == ["country", "region"]


@pytest.mark.parametrize(
    "headings", [("EP", "Prime Acquise"), ("lob", "LINE_OF_BUSINESS")]
)
def test_rejects_columns_that_resolve_to_the_same_field(
    spark, five_policies_dir, headings
):
    spark.range(1).selectExpr("1", "2").toDF(*headings).createOrReplaceTempView(
        "clashing"
    )
    with pytest.raises(FieldNameError, match="mean the same field"):
        language.canonical_headings(spark, five_policies_dir, table="clashing")


def test_shared_synonym_links_to_both_terms(spark, inputs):
    questions = rows(
        "question_id measure_phrase", (1, " L/R "), (2, "Cost Ratio"), (3, "margin")
    )
    linked = language.link_terms(
        spark, inputs(**FIVE_POLICY_BOOK, questions=questions)
    ).dropna(subset="term")
    assert set(rows_by_key(linked, "question_id", "term")) == {
        (1, "Loss Ratio"),
        (2, "Expense Ratio"),
        (2, "Combined Ratio"),
    }


def test_value_dictionary_maps_variants_to_the_most_frequent_spelling(spark, inputs):
    insureds = rows(
        "customer_id segment", ("a", "SME"), ("b", "SME"), ("c", "sme "), ("d", None)
    )
    values = language.value_dictionary(spark, inputs(insureds=insureds)).collect()
    assert sorted(row[1:] for row in values) == [("SME", 2, "SME"), ("sme ", 1, "SME")]
