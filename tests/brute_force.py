"""Naive reference implementations of the text processing, used to verify the Spark jobs."""

import math
import re
from datetime import datetime

MISSING_TOKENS = (None, "", "NA", "N/A", "NULL")
TIMESTAMP_HEADERS = (
    "TransactionCompleted",
    "Transaction Completed",
    "Transaction_Completed",
    "CompletedAt",
)


def parse_csv_records(text):
    """Parse CSV text into records character by character. Return None on an unterminated quote."""
    records, fields, state = [], [""], "new record"
    for char in re.findall(r"\r\n|.", text.removeprefix("﻿"), re.DOTALL):
        if state == "quoted":
            state = "closing" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closing" else ""
            state = "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "new cell"
        elif char in ("\n", "\r\n"):
            records += [] if state == "new record" else [fields]
            fields, state = [""], "new record"
        else:
            fields[-1], state = fields[-1] + char, "plain"
    if state == "quoted":
        return None
    return records if state == "new record" else [*records, fields]


def parse_checkout_csv(text):
    """Parse a transaction export and return its rejection reason (None if valid) and typed rows."""
    records = parse_csv_records(text)
    if not records:
        return "unreadable", []
    headers = [header.strip() for header in records[0]]
    if "TransactionBy" not in headers:
        return "missing_column", []
    timestamp_header = next(
        (header for header in TIMESTAMP_HEADERS if header in headers), None
    )
    rows = []
    for record in records[1:]:
        first_value_by_header = dict(reversed(list(zip(headers, record))))
        fields = {
            header: value
            for header, value in first_value_by_header.items()
            if value not in MISSING_TOKENS
        }
        rows.append(
            (
                fields.get("TransactionBy", "nan"),
                parse_number(fields.get("TransactionTime", "")),
                parse_timestamp(fields.get(timestamp_header, "")),
                *map(fields.get, ("OrderType", "OrderSource", "OrderMethod")),
            )
        )
    return None, rows


def parse_number(text):
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def parse_timestamp(text):
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%m/%d/%Y %I:%M:%S %p"):
        try:
            return datetime.strptime(text.strip(" "), fmt)
        except ValueError:
            continue
    return None


def name_key(name):
    valid_chars = (
        c
        for c in (name or "").strip().lower()
        if c.isalnum() or c.isspace() or c == "_"
    )
    return " ".join(re.split(r"\s+", "".join(valid_chars)))


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        diagonal, costs[0] = costs[0], i
        for j, right_char in enumerate(right, 1):
            min_cost = min(
                costs[j] + 1, costs[j - 1] + 1, diagonal + (left_char != right_char)
            )
            diagonal, costs[j] = costs[j], min_cost
    return costs[-1]


def is_within_edit_distance(max_edits, left, right):
    return (
        abs(len(left) - len(right)) <= max_edits
        and edit_distance(left, right) <= max_edits
    )


def components(nodes, edges):
    """Return the connected components of an undirected graph."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
