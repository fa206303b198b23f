"""Hosts for a caller's opaque Python logic.

Built-in Column expressions are always preferred; these exist for logic that
arrives as Python. Data crosses to Python in Arrow batches (pandas UDFs,
``mapInArrow``), never row by row through pickling, and every operator runs per
partition with no shuffle except the final merge of :func:`combine`, which sees
one small partial per input partition.
"""

from __future__ import annotations

import logging
import pickle
import sys
import threading
from collections.abc import Callable, Iterable, Iterator
from typing import Any, Protocol

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

log = logging.getLogger(__name__)

# Ship this package's functions to Python workers by value, so a caller's
# function defined here (or closing over helpers here) runs on executors that
# do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules["tidepool"])


def map_rows(df: DataFrame, fn: Callable[[Any], Any], column: str, output: str = "value", return_type: str = "string") -> DataFrame:
    """One output per input row: ``output = fn(column)``, evaluated in Arrow batches."""

    @pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return pd.Series([fn(v) for v in values.tolist()], index=values.index, dtype=object)

    return df.select(apply(F.col(column)).alias(output))


def filter_rows(df: DataFrame, predicate: Callable[[dict], bool]) -> DataFrame:
    """Rows for which ``predicate(row_as_dict)`` is true, unchanged, schema kept."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = pa.array([bool(predicate(row)) for row in batch.to_pylist()], type=pa.bool_())
            yield batch.filter(mask)

    return df.mapInArrow(keep, df.schema)


def flat_map_rows(df: DataFrame, fn: Callable[[Any], Iterable[Any]], column: str, output: str = "value", output_type: str = "string") -> DataFrame:
    """Zero or more output rows per input row: every value ``fn(column)`` yields."""
    arrow_type = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}[output_type]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [v for x in batch.column(0).to_pylist() for v in fn(x)]
            yield pa.RecordBatch.from_arrays([pa.array(out, type=arrow_type)], names=[output])

    return df.select(column).mapInArrow(expand, f"`{output}` {output_type}")


class CombineFn(Protocol):
    """A mergeable aggregate, as a caller defines it."""

    def create_accumulator(self) -> Any: ...
    def add_input(self, accumulator: Any, value: Any) -> Any: ...
    def merge_accumulators(self, accumulators: Iterable[Any]) -> Any: ...
    def extract_output(self, accumulator: Any) -> Any: ...


def combine(df: DataFrame, column: str, fn: CombineFn, output_schema: str) -> DataFrame:
    """Run a caller's mergeable aggregate over one column.

    Each partition folds its rows into one accumulator (pickled); the partials,
    one per partition, are merged and extracted in a single small task. The
    result does not depend on how the input is split. ``extract_output`` returns
    a tuple matching ``output_schema``; empty input extracts the fresh accumulator.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = fn.create_accumulator()
        for batch in batches:
            for v in batch.column(0).to_pylist():
                acc = fn.add_input(acc, v)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(acc)], type=pa.binary())], names=["acc"])

    names = [f.split()[0].strip("`") for f in output_schema.split(",")]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accs = [pickle.loads(b) for batch in batches for b in batch.column(0).to_pylist()]
        merged = fn.merge_accumulators([fn.create_accumulator(), *accs])
        values = fn.extract_output(merged)
        yield pa.RecordBatch.from_pylist([dict(zip(names, values))])

    partials = df.select(column).mapInArrow(partial, "acc binary")
    return partials.repartition(1).mapInArrow(merge, output_schema)


def executor_log() -> logging.Logger:
    """The log of a Python worker: INFO lines on the executor's standard error."""
    out = logging.getLogger("tidepool.executor")
    if not out.handlers:
        out.addHandler(logging.StreamHandler())
        out.setLevel(logging.INFO)
        out.propagate = False
    return out


def log_rows(df: DataFrame, name: str, emit: Callable[[str], None] | None = None) -> None:
    """Log every row of ``df`` on the executor that holds it; none reaches the driver.

    ``emit`` takes the messages in place of :func:`executor_log`.
    """

    def write(rows: Iterator[Row]) -> None:
        out = emit or executor_log().info
        for row in rows:
            out(f"{name}: {row.asDict()}")

    df.foreachPartition(write)


def run_observed(df: DataFrame, action: Callable[[DataFrame], Any], name: str = "rows_seen", report: Callable[[int], None] | None = None) -> Any:
    """``action(df)``, with the number of rows that passed reported once it is done.

    Every call reports its own run, also of the same ``df``; a run that fails reports
    nothing. ``report`` is by default a log line at INFO. The rows are counted in flight.
    An ``action`` that runs several Spark actions reports the first.
    """
    seen = Observation(name)
    result = action(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    (report or (lambda n: log.info("%s: %d rows", name, n)))(int(seen.get["rows"]))
    return result


def observe_rows(df: DataFrame, name: str = "rows_seen", report: Callable[[int], None] | None = None) -> tuple[DataFrame, Observation]:
    """Count rows in flight without changing them or adding a pass over the data.

    Returns the observed DataFrame and its :class:`Observation`; once the first
    action on it completes, ``report`` (default: log at INFO) receives the count.
    Spark fills an observation once, so later actions on the same DataFrame report
    nothing: use :func:`run_observed` for those.
    """
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    sink = report or (lambda n: log.info("%s: %d rows", name, n))

    def wait_and_report() -> None:
        try:
            sink(int(obs.get["rows"]))
        except Exception:  # the session ended before any action ran
            log.debug("observation %s never completed", name)

    threading.Thread(target=wait_and_report, name=f"observe-{name}", daemon=True).start()
    return observed, obs
