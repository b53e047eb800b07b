"""Making a job stop at its most awkward moments."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame

from cinetally.files import SUCCESS_MARKER_CONF
from cinetally.sinks.tables import write_table


class SimulatedCrash(Exception):
    """Stands for the loss of the application."""


@contextmanager
def interrupted_write(table_name: str, finished: bool = False) -> Iterator[None]:
    """Stop at the next version of a keyed table: just before it is marked finished, or after."""

    def write_then_stop(rows: DataFrame, path: str) -> None:
        if Path(path).parent.name != table_name:
            write_table(rows, path)
            return
        rows.write.options(**dict.fromkeys(SUCCESS_MARKER_CONF, finished)).parquet(path)
        raise SimulatedCrash(path)

    with patch("cinetally.sinks.keyed_table.write_table", write_then_stop):
        yield
