"""Roll a stored book forward to a later valuation date."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.book import Book
from lossbook.functions.money import ratio
from lossbook.functions.values import totals
from lossbook.operators.claims import flag_large_loss, net_incurred
from lossbook.operators.feed import merge_policies
from lossbook.operators.frames import union_all
from lossbook.operators.ledger import apply_movements
from lossbook.operators.views import mv_portfolio
from lossbook.sources.inputs import input_schema
from lossbook.sources.workspace import materialize

Tables = Mapping[str, DataFrame]


class _RolledForwardBook(Book):
    """A book whose loss run has been rolled forward. Claims that exist only in the ledger have no loss date yet."""

    def valued_claims(self) -> DataFrame:
        has_occurred = (F.col("loss_date") <= self.valuation_date) | (
            F.col("outcome") == "inserted"
        )
        claims_df = self.raw("claims").where(has_occurred)
        return flag_large_loss(net_incurred(claims_df.drop("outcome"))).withColumn(
            "loss_year", F.year("loss_date")
        )


def build_closing_book(
    opening_book: Book,
    stored_tables: Tables,
    messages: DataFrame,
    movements: DataFrame,
    valuation_date: date,
) -> Book:
    """Merge typed policy messages and new ledger movements into the stored tables.

    Claims that were excluded by the opening valuation date cutoff are added back.
    """

    def select_input_columns(df: DataFrame, name: str) -> DataFrame:
        return df.select(*input_schema(name).names)

    excluded_claims_df = opening_book.raw("claims").where(
        ~(F.col("loss_date") <= opening_book.valuation_date).eqNullSafe(True)
    )
    merged_tables = {
        "policies": select_input_columns(
            merge_policies(
                select_input_columns(stored_tables["policies"], "policies"), messages
            ),
            "policies",
        ),
        "claims": materialize(
            apply_movements(
                select_input_columns(stored_tables["claims"], "claims").unionByName(
                    excluded_claims_df
                ),
                movements,
            )
        ),
    }
    return _RolledForwardBook(
        lambda name: (
            merged_tables[name] if name in merged_tables else opening_book.raw(name)
        ),
        valuation_date,
    )


def movement_report(opening: Tables, closing: Tables) -> DataFrame:
    """Compare the opening and closing books by line of business and underwriting year.

    Reports each book's policy count, earned premium, incurred loss and loss ratio.
    """
    group_columns = ["line_of_business", "underwriting_year"]
    books = {"opening": opening, "closing": closing}
    measures = {
        "policies": "Policy Count",
        "earned": "Earned Premium",
        "incurred": "Incurred Loss",
    }

    def query_measures(snapshot: str) -> DataFrame:
        view = mv_portfolio(books[snapshot]["policies"], books[snapshot]["claims"])
        return view.query(list(measures.values()), group_columns).toDF(
            *group_columns, *[f"{snapshot}_{name}" for name in measures]
        )

    measure_columns = [f"{snapshot}_{name}" for name in measures for snapshot in books]
    combined_df = (
        union_all(map(query_measures, books))
        .groupBy(*group_columns)
        .agg(*totals(*measure_columns))
    )
    return combined_df.withColumns(
        {
            f"{snapshot}_ratio": ratio(f"{snapshot}_incurred", f"{snapshot}_earned")
            for snapshot in books
        }
    )
