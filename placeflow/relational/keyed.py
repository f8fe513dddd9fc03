"""Per-key row selection and aggregation. All operations reduce rows map-side, before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.functions.sql import comma_separated


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` with grouping keys and aggregates given as SQL expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Return the first full row per key by the ``order_by`` columns, plus any aggregates over its group."""
    return _extreme_per_key("min", df, keys, order_by, agg_exprs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Return the last full row per key by the ``order_by`` columns, plus any aggregates over its group."""
    return _extreme_per_key("max", df, keys, order_by, agg_exprs)


def _extreme_per_key(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_exprs: Sequence[str],
) -> DataFrame:
    fields = [
        *order_by,
        *(column for column in df.columns if column not in (*keys, *order_by)),
    ]
    aggregated = aggregate(
        df,
        keys,
        f"{agg_func}(struct({comma_separated(fields)})) AS _winner",
        *agg_exprs,
    )
    return aggregated.selectExpr("* EXCEPT (_winner)", "_winner.*")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_col``."""
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {comma_separated(keys)} ORDER BY {order_by}) AS {rank_col}",
    )
    return ranked.where(f"{rank_col} <= {n}")


def aggregate_with_subtotals(
    df: DataFrame, grains: Mapping[str, Sequence[str]], measures: Mapping[str, str]
) -> DataFrame:
    """Sum ``measures`` (numeric or boolean expressions) at each named grain and at grain ``total``, in one pass.

    String keys that a grain does not use are set to the empty string. Unlike a rollup, this returns
    the grand total row even for empty input.
    """
    keys = list(
        dict.fromkeys(key for grain_keys in grains.values() for key in grain_keys)
    )

    def build_grouping_exprs(grain: str, grain_keys: Sequence[str]) -> list[str]:
        return [
            f"'{grain}' AS grain",
            *(key if key in grain_keys else f"'' AS {key}" for key in keys),
        ]

    grouping_sets = comma_separated(
        f"struct({comma_separated(build_grouping_exprs(*grain))})"
        for grain in {**grains, "total": ()}.items()
    )
    measure_exprs = (
        f"CAST({expr} AS bigint) AS {name}" for name, expr in measures.items()
    )
    zero_total = df.sparkSession.sql(
        "SELECT "
        + comma_separated(
            [
                *build_grouping_exprs("total", ()),
                *(f"0L AS {name}" for name in measures),
            ]
        )
    )
    expanded = df.selectExpr(
        f"inline(array({grouping_sets}))", *measure_exprs
    ).unionByName(zero_total)
    return aggregate(
        expanded, ["grain", *keys], *(f"sum({name}) AS {name}" for name in measures)
    )
