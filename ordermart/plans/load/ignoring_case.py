"""Load the star schema, emulating a case-insensitive database collation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.parsing import folded
from ordermart.model import DIMENSIONS, EXPORT
from ordermart.operators.joins import Lookup, lookup_sparse
from ordermart.plans.load.full_load import FullLoad
from ordermart.plans.profiling.spellings import find_spelling_variants
from ordermart.plans.star import Star
from ordermart.sources.files import Folder
from ordermart.sources.scratch import Scratch
from ordermart.sources.tables import Source, open_tables
from ordermart.sources.warehouse import Warehouse

_DIMENSION_ATTRIBUTES = [
    name for dimension in DIMENSIONS for name in dimension.attributes
]


def load_star_ignoring_case(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Run a full load, ignoring case and trailing spaces when comparing dimension attributes.

    ``'Ground'`` and ``'ground '`` map to one member, and such variants of a name are not treated
    as a conflict. Each member uses the most frequent spelling.
    """
    staged = open_tables(spark, source)[EXPORT]
    load = FullLoad(Warehouse(spark, target))
    with Scratch(spark) as scratch:
        normalise_spellings = partial(
            with_usual_spellings, variants=find_case_variants(staged, scratch)
        )
        report = load.run_parsed(load.parse(staged, scratch, normalise_spellings))
    return Star(spark, report.release).order_lines()


def find_case_variants(staged: DataFrame, scratch: Scratch) -> dict[str, Lookup]:
    """Return a canonical spelling lookup for each dimension attribute that has variants."""
    path = scratch.new_path()
    variants = find_spelling_variants(staged, _DIMENSION_ATTRIBUTES)
    # Partition by column name so each lookup has its own size estimate and most can be broadcast.
    variants.select("column_name", "folded", "usual_spelling").write.parquet(
        path, partitionBy="column_name"
    )
    spark = staged.sparkSession
    affected_columns = [
        dir_name.partition("=")[2]
        for dir_name in Folder(spark, path).names("column_name=*")
    ]

    def read_spelling_lookup(name: str) -> Lookup:
        reader = spark.read.schema("folded string, usual_spelling string")
        lookup_df = reader.parquet(f"{path}/column_name={name}")
        return Lookup(
            lookup_df.toDF(f"folded_{name}", f"usual_{name}"),
            [f"folded_{name}"],
            "left",
        )

    return {name: read_spelling_lookup(name) for name in affected_columns}


def with_usual_spellings(staged: DataFrame, variants: dict[str, Lookup]) -> DataFrame:
    """Replace dimension attribute variants in the staged lines with their canonical spelling."""
    keyed_df = staged.withColumns({f"folded_{name}": folded(name) for name in variants})
    canonical_columns = {name: F.coalesce(f"usual_{name}", name) for name in variants}
    return (
        lookup_sparse(keyed_df, *variants.values())
        .withColumns(canonical_columns)
        .select(*staged.columns)
    )
