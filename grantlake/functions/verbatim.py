"""Split a JSON array into its elements without reserializing them."""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def extract_raw_json_elements(json_col: str, array_key: str) -> Column:
    """Return the raw elements of the array at ``array_key`` in the JSON object in ``json_col``.

    Line breaks between tokens become spaces, so each element fits on one line. The result is
    empty unless the input is exactly one JSON object containing that array. Values nested too
    deeply to decode are extracted by bracket matching and left for downstream validation.

    Spark's JSON functions reserialize what they parse: they lose decimal precision, reformat
    numbers and escapes, and unquote strings. Raw data must not change, so this step runs in
    Python, where the standard decoder reports each value's end offset. The helpers are nested so
    they are serialized with the UDF and executors don't need this package installed.
    """
    separator_pattern = re.compile(r"[ \t\r\n,:]*")
    string_or_bracket_pattern = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[\[\]{}]')

    def reject_constant(constant):
        raise ValueError(f"{constant} is not JSON")

    def find_value_end(body, start, decoder):
        try:
            return decoder.raw_decode(body, start)[1]
        except RecursionError:
            depth = 0
            for token in string_or_bracket_pattern.finditer(body, start):
                depth += (token[0] in "[{") - (token[0] in "]}")
                if depth == 0:
                    return token.end()
            raise ValueError("a bracket is never closed") from None

    def find_value_spans(body, decoder):
        """Return the (start, end) offsets of the target elements and of all scanned values."""
        element_spans, scanned_spans = [], []
        pos = separator_pattern.match(body, body.index("{") + 1).end()
        while body[pos] == '"':
            key, pos = decoder.raw_decode(body, pos)
            start = separator_pattern.match(body, pos).end()
            if key == array_key and body[start] == "[":
                element_spans, pos = [], start + 1
                while body[(start := separator_pattern.match(body, pos).end())] != "]":
                    pos = find_value_end(body, start, decoder)
                    element_spans.append((start, pos))
                scanned_spans += element_spans
                pos = start + 1
            else:
                pos = find_value_end(body, start, decoder)
                scanned_spans.append((start, pos))
            pos = separator_pattern.match(body, pos).end()
        return element_spans, scanned_spans

    def extract_elements(body, decoder):
        if not body.lstrip().startswith("{"):
            return []
        element_spans, scanned_spans = find_value_spans(body, decoder)
        # Validate the surrounding syntax by decoding with a placeholder for each scanned value.
        offsets = [0, *(offset for span in scanned_spans for offset in span), len(body)]
        envelope = decoder.decode(
            " 0 ".join(
                body[start:end] for start, end in zip(offsets[::2], offsets[1::2])
            )
        )
        if not isinstance(envelope.get(array_key), list):
            return []
        return [
            body[start:end].replace("\r", " ").replace("\n", " ")
            for start, end in element_spans
        ]

    @arrow_udf("array<string>")
    def extract_elements_udf(bodies: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(parse_int=str, parse_constant=reject_constant)
        results = []
        for body in bodies:
            try:
                results.append(extract_elements(body.as_py() or "", decoder))
            except (ValueError, IndexError):
                results.append([])
        return pa.array(results, pa.list_(pa.string()))

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it in downstream filters.
    return extract_elements_udf.asNondeterministic()(json_col)
