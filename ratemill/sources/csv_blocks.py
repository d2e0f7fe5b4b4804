"""Find record boundaries in a block of a CSV file, regardless of where the block starts.

A double quote opens a quoted value only at the start of a field; anywhere else it is a literal
character. Inside the value, a doubled quote is an escaped quote and a lone quote closes it. A
record with an unterminated quote ends at the end of that line, so subsequent lines are not lost.

A block owns the lines that start in it. Whether its first line continues a quoted value depends on
all preceding blocks, so each block is scanned for both cases, and only the summaries are sorted.
"""

import codecs
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa

from ratemill.sources.files import task_file_system

_SCAN_RESULT_SCHEMA = "struct<start: long, records: long, records_if_open: long>"
BLOCK_SUMMARY_SCHEMA = (
    f"is_blank boolean, closes_quote boolean, readings array<{_SCAN_RESULT_SCHEMA}>"
)
SPLIT_SCHEMA = "start long, end long, earlier_records long, has_header boolean"

_CLOSING_QUOTE_PATTERN = re.compile(rb'(?:[^"]++|"")*+"')


class RecordParser:
    def __init__(self, separator: str):
        delimiters = re.escape(separator.encode()) + rb"\n"
        token_pattern = rb'[^"\n]++|(?<=[^%s])"|"%s' % (
            delimiters,
            _CLOSING_QUOTE_PATTERN.pattern,
        )
        self._record = re.compile(rb"(?:%s)*+" % token_pattern)
        self._tidy = re.compile(rb"(?:%s(?![^%s]))*+" % (token_pattern, delimiters))

    def spans(self, data: bytes) -> Iterator[tuple[int, int, bool]]:
        """Yield each record's start and end offsets, and whether it has an unterminated quote."""
        start = 0
        while start < len(data):
            end = self._record.match(data, start).end()
            if has_open_quote := data.startswith(b'"', end):
                end = data.find(b"\n", end) % (len(data) + 1)
            yield start, end, has_open_quote
            start = end + 1

    def outline(self, path: str, start: int, end: int) -> dict:
        """Summarize a block for both starting states: outside and inside a quoted value.

        Each scan result has the `start` offset of the first record that begins in the block and the
        number of such `records`. If a quote is left open and a later block closes it, the record
        count is `records_if_open` instead.
        """
        offset, data = _read_complete_lines(path, start, end)
        scan_results = []
        for in_quotes in (0, 1):
            spans = list(self.spans(b'"' * in_quotes + data))
            open_index = next((i for i, span in enumerate(spans) if span[2]), None)
            block_spans = spans[in_quotes:]
            scan_results.append(
                {
                    "start": (
                        offset + block_spans[0][0] - in_quotes if block_spans else None
                    ),
                    "records": len(block_spans),
                    "records_if_open": (
                        None if open_index is None else open_index + 1 - in_quotes
                    ),
                }
            )
        closes_quote = _CLOSING_QUOTE_PATTERN.match(data) is not None
        return {
            "is_blank": not data.strip(b"\r\n"),
            "closes_quote": closes_quote,
            "readings": scan_results,
        }

    def records(self, path: str, start: int, end: int) -> Iterator[tuple[str, bool]]:
        """Yield the text of each record in a split, and whether its quoting is malformed.

        A record is malformed if it has an unterminated quote, or if it spans multiple lines and has
        text after a closing quote, as happens when two stray quotes merge the lines between them.
        """
        _, data = _read_complete_lines(path, start, end)
        for record_start, record_end, has_open_quote in self.spans(data):
            text = data[record_start:record_end].removesuffix(b"\r")
            is_malformed = has_open_quote or (
                b"\n" in text and not self._tidy.fullmatch(text)
            )
            yield text.decode(errors="replace"), is_malformed


def plan_splits(block_summaries: list[dict]) -> Iterator[dict]:
    """Convert one file's block summaries into input splits aligned to record boundaries."""
    total_records, has_header = 0, True
    sorted_blocks = sorted(
        block_summaries, key=lambda block: (block["path"], block["start"])
    )
    for _, blocks in groupby(sorted_blocks, key=lambda block: block["path"]):
        blocks, splits, in_quotes = list(blocks), [], False
        last_closing_start = max(
            (block["start"] for block in blocks if block["closes_quote"]), default=0
        )
        for block in blocks:
            scan = block["readings"][in_quotes]
            in_quotes = (
                scan["records_if_open"] is not None
                and block["start"] < last_closing_start
            )
            if count := scan["records_if_open" if in_quotes else "records"]:
                start = scan["start"] if splits else 0
                splits.append(
                    block
                    | {
                        "start": start,
                        "earlier_records": total_records,
                        "has_header": has_header,
                    }
                )
            total_records = total_records + count
            has_header = has_header and block["is_blank"]
        end_offsets = [*(split["start"] for split in splits[1:]), blocks[-1]["end"]]
        yield from (split | {"end": end} for split, end in zip(splits, end_offsets))


def _read_complete_lines(path: str, start: int, end: int) -> tuple[int, bytes]:
    """Read the lines that begin in `[start, end)`; return their starting offset and bytes."""
    fs, fs_path = task_file_system(path)
    with fs.open_input_file(fs_path) as file:
        offset = max(start - 1, 0)
        data = file.read_at(end - offset, offset)
        if start:
            skip_bytes = data.find(b"\n") + 1 or len(data)
        else:
            skip_bytes = len(codecs.BOM_UTF8) * data.startswith(codecs.BOM_UTF8)
        if skip_bytes < len(data) and not data.endswith(b"\n"):
            data += b"".join(_read_rest_of_line(file, end))
    return offset + skip_bytes, data[skip_bytes:]


def _read_rest_of_line(file: pa.NativeFile, start: int) -> Iterator[bytes]:
    file.seek(start)
    while chunk := file.read(1 << 16):
        line, line_feed, _ = chunk.partition(b"\n")
        yield line + line_feed
        if line_feed:
            return
