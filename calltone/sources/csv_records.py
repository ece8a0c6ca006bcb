"""Find and parse CSV records in a sequence of lines that may start mid-record.

A quote is special only at the start of a field, and is escaped by doubling inside a quoted field.
A line therefore starts in one of two states: inside a quoted field (*open*), or at a new record.
"""

import csv
import io
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv

_QUOTED_REST = r'(?:[^"]|"")*"'
_BLANK_LINES = [b"", b"\r"]


def open_after(lines: pa.Array) -> np.ndarray:
    """Return whether each line ends inside a quoted field, for both possible initial states.

    Row 0 assumes the input starts outside quotes, and row 1 inside. Each line preserves, toggles or
    resets the state, so the result is the last reset value XOR the parity of the toggles since.
    """
    field = _field_pattern("")
    open_from_closed = ~_matches(lines, f"{field}(?:,{field})*")
    open_from_open = ~_matches(
        lines, f"{_QUOTED_REST}{_unquoted_pattern('')}(?:,{field})*"
    )
    parity = np.logical_xor.accumulate(open_from_closed & ~open_from_open)
    last_reset = np.maximum.accumulate(
        np.where(open_from_closed == open_from_open, np.arange(len(lines)), -1)
    )
    return parity ^ np.where(
        last_reset >= 0, (open_from_closed ^ parity)[last_reset], [[False], [True]]
    )


def count_records(batches: Iterable[pa.Array]) -> tuple[list[int], list[bool]]:
    """Return the number of records ending in the batches and the final quote state, per initial state."""
    counts = np.zeros(2, int)
    states = np.array([0, 1])
    for lines in batches:
        is_open = open_after(lines)[states]
        counts += (~is_open & ~_is_blank(lines)).sum(axis=1)
        states = is_open[:, -1].astype(int)
    return counts.tolist(), (states == 1).tolist()


def join_lines(
    batches: Iterable[pa.Array], is_open: bool
) -> Iterator[tuple[pa.Array, bool]]:
    """Assemble lines into records, yielding ``(records, is_complete)`` batches. Blank lines are skipped.

    Only the first and last records can be fragments, and each fragment is yielded in its own batch.
    """
    buffer, starts_mid_record = [], is_open
    for lines in batches:
        states = open_after(lines)[int(is_open)]
        is_open = states[-1]
        end_offsets = np.flatnonzero(~states) + 1 + sum(map(len, buffer))
        buffer.append(lines)
        if not len(end_offsets):
            continue
        lines = pa.concat_arrays(buffer)
        records = _concat_lines(lines, end_offsets)
        buffer = [lines[end_offsets[-1] :]]
        if starts_mid_record:
            yield records[:1], False
            records, starts_mid_record = records[1:], False
        if len(records := records.filter(~_is_blank(records))):
            yield records, True
    if is_open:
        yield _concat_lines(pa.concat_arrays(buffer), [sum(map(len, buffer))]), False


def parse_header(record: bytes) -> list[str]:
    """Parse column names from a header. As in Spark, empty or duplicate names get an index suffix."""
    names = []
    stream = io.StringIO(record.decode(errors="replace"), newline="")
    for index, name in enumerate(next(csv.reader(stream))):
        is_duplicate = name.lower() in map(str.lower, names)
        names.append(f"{name or '_c'}{index}" if is_duplicate or not name else name)
    return names


def has_field_count(records: pa.Array, count: int) -> np.ndarray:
    """Return whether each record has ``count`` fields and no unquoted carriage return except at its end."""
    return _matches(records, ",".join([_field_pattern(r"\r")] * count) + r"\r?")


def read_fields(
    records: pa.Array, names: Sequence[str], keep_empty_text: bool
) -> pa.Table:
    """Parse records into string columns. Each record must have one field per column name."""
    # Prepend a line feed so that a byte order mark at the start of the first field is kept as data.
    csv_bytes = b"\n" + _concat_lines(records, [len(records)])[0].as_py() + b"\n"
    return arrow_csv.read_csv(
        pa.py_buffer(csv_bytes),
        arrow_csv.ReadOptions(
            use_threads=False, block_size=len(csv_bytes) + 1, column_names=names
        ),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(
            check_utf8=False,
            column_types=dict.fromkeys(names, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=not keep_empty_text,
        ),
    )


def _unquoted_pattern(excluded_chars: str) -> str:
    return f'(?:[^",{excluded_chars}][^,{excluded_chars}]*)?'


def _field_pattern(excluded_chars: str) -> str:
    return f'(?:"{_QUOTED_REST})?{_unquoted_pattern(excluded_chars)}'


def _matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(lines, rf"\A{pattern}\z"))


def _is_blank(lines: pa.Array) -> np.ndarray:
    return np.asarray(pc.is_in(pc.binary_slice(lines, 0, 2), pa.array(_BLANK_LINES)))


def _concat_lines(lines: pa.Array, end_offsets: Sequence[int]) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(np.append(0, end_offsets).astype(np.int32), lines),
        b"\n",
    )
