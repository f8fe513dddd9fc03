"""Storage for all four capture logs, with a shared index mapping each request to its latest capture."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from placeflow.functions.sql import comma_separated, quote
from placeflow.operators.captures import CAPTURE_ORDER, IndexedLog
from placeflow.relational.keyed import last_per_key
from placeflow.relational.positions import Positioned
from placeflow.session import run_concurrently
from placeflow.sources.tables import CAPTURE_LOGS, SCHEMAS
from placeflow.storage.published import Output

REQUEST_COLUMNS = ("log_name", "http_method", "url", "request_body")

_INDEX_TABLE = "index"
_OUTCOME_COLUMNS = ("capture_id", "fetched_at", "http_status", "fetch_error")
_INDEX_SCHEMA = comma_separated(
    [
        *(f"{column} string" for column in ("address", *REQUEST_COLUMNS)),
        "capture_id bigint, fetched_at timestamp, http_status int, fetch_error string",
        "file_name string, row_index bigint, delivery int, first_delivery int",
    ]
)
# All area requests share one URL, so include the request body in the bucket key to avoid skew.
_ADDRESS_EXPR = "concat(url, request_body) AS address"


@dataclass(frozen=True)
class CaptureStore:
    """Ingests deliveries of captures and serves lookups by reading only the files with matching responses.

    Each delivery is stored as received and is not reread when later ones are added. The index gains one
    partition per delivery, with the outcome, file and row of that delivery's latest capture per request.
    Partitions are bucketed by ``address``, so merges and joins avoid a shuffle, and are compacted into one
    after ``max_index_parts``. Captures and index are committed atomically, so an interrupted update has
    no effect and is safe to retry.
    """

    output: Output
    max_index_parts: int = 16

    def add(self, delivery_name: str, logs: Mapping[str, DataFrame]) -> bool:
        """Ingest ``logs`` unless a delivery with this name already exists. Return whether it was added."""
        if not delivery_name or not logs or logs.keys() - set(CAPTURE_LOGS):
            raise ValueError(
                f"A delivery needs a name, and rows of one or more of {comma_separated(CAPTURE_LOGS)}."
            )
        with self.output.bundle() as txn:
            existing_deliveries = _list_deliveries(txn)
            if delivery_name in existing_deliveries:
                return False
            conformed_logs = {
                name: df.to(StructType.fromDDL(SCHEMAS[name]))
                for name, df in logs.items()
            }
            stored_logs = txn.append_tables(conformed_logs, delivery_name)
            index_dfs = [
                _build_index_entries(name, df, len(existing_deliveries) + 1)
                for name, df in stored_logs.items()
            ]
            if len(txn.layout(_INDEX_TABLE).parts) >= self.max_index_parts:
                index_dfs.append(_read_index(txn))
                txn.clear(_INDEX_TABLE)
            txn.append_clustered(
                _INDEX_TABLE,
                _merged(reduce(DataFrame.unionByName, index_dfs)),
                "address",
            )
        return True

    def index(self) -> DataFrame:
        """Return the outcome and location of each request's latest capture, and how the last delivery changed it.

        ``change_kind`` is ``added``, ``replaced`` or ``kept``. A duplicate capture does not count as a replacement.
        """
        last_delivery = len(_list_deliveries(self.output))
        change_kind_expr = f"CASE {last_delivery} WHEN first_delivery THEN 'added' WHEN delivery THEN 'replaced' ELSE 'kept' END"
        return _merged(_read_index(self.output)).selectExpr(
            "*", f"{change_kind_expr} AS change_kind"
        )

    def answers(
        self, requests_df: DataFrame | None = None, body_expr: str = "body"
    ) -> DataFrame:
        """Return the latest capture of the given requests (default: all), selecting the body with ``body_expr``.

        Requests that were never captured are omitted. Link probes have a null body.
        """
        index_df = _merged(_read_index(self.output))
        if requests_df:
            index_df = index_df.join(
                requests_df.selectExpr(*REQUEST_COLUMNS, _ADDRESS_EXPR).distinct(),
                ["address", *REQUEST_COLUMNS],
                "semi",
            )

        def read_log(name: str) -> DataFrame:
            return self._captures(name).pick(
                _get_row_locations(index_df, name),
                lambda df: _add_request_columns(name, df).selectExpr(
                    *REQUEST_COLUMNS, *_OUTCOME_COLUMNS, body_expr
                ),
            )

        return reduce(
            DataFrame.union,
            run_concurrently(
                self.output.spark, *(partial(read_log, name) for name in CAPTURE_LOGS)
            ),
        )

    def log(self, name: str) -> IndexedLog:
        """Return one capture log as an ``IndexedLog`` for the school and restaurant jobs."""
        index_df = _get_row_locations(_read_index(self.output), name)
        captures = self._captures(name)
        if "request_body" not in captures.rows.columns:
            index_df = index_df.selectExpr("* EXCEPT (url)", "address AS url")
        return IndexedLog(
            captures,
            index_df.select(captures.rows.drop("body").columns),
            is_stored=True,
        )

    def _captures(self, name: str) -> Positioned:
        return replace(
            Positioned.of(self.output.read_table(name, SCHEMAS[name]), "file_name"),
            is_small=False,
        )


def _list_deliveries(output: Output) -> set[str]:
    return {
        partition
        for name, layout in output.tables().items()
        if name in CAPTURE_LOGS
        for partition in layout.parts
    }


def _read_index(output: Output) -> DataFrame:
    return output.read_clustered(_INDEX_TABLE, _INDEX_SCHEMA, "address")


def _add_request_columns(name: str, captures_df: DataFrame) -> DataFrame:
    """Add default values for any request or body columns missing from the log."""
    defaults = {
        "log_name": quote(name),
        "http_method": "'GET'",
        "request_body": "''",
        "body": "string(NULL)",
    }
    default_exprs = (
        f"{value} AS {column}"
        for column, value in defaults.items()
        if column not in captures_df.columns
    )
    return captures_df.selectExpr("*", *default_exprs)


def _build_index_entries(
    name: str, stored_df: DataFrame, delivery_number: int
) -> DataFrame:
    location_exprs = (
        "_metadata.file_name",
        "_metadata.row_index",
        f"{delivery_number} AS delivery",
        f"{delivery_number} AS first_delivery",
    )
    return _add_request_columns(name, stored_df).selectExpr(
        _ADDRESS_EXPR, *REQUEST_COLUMNS, *_OUTCOME_COLUMNS, *location_exprs
    )


def _merged(index_df: DataFrame) -> DataFrame:
    """Deduplicate to the latest index entry per request, breaking ties by earliest delivery."""
    candidates_df = index_df.selectExpr(
        "* EXCEPT (first_delivery)", "-delivery AS seniority", "first_delivery AS since"
    )
    latest_df = last_per_key(
        candidates_df,
        ["address", *REQUEST_COLUMNS],
        [*CAPTURE_ORDER, "seniority"],
        "min(since) AS first_delivery",
    )
    return latest_df.drop("seniority", "since")


def _get_row_locations(index_df: DataFrame, name: str) -> DataFrame:
    log_index_df = index_df.where(f"log_name = {quote(name)}")
    return log_index_df.selectExpr(
        "*", "xxhash64(file_name) AS _file", "row_index AS _row"
    )
