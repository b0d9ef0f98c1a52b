"""Reading the shuffles and sorts out of plans."""

import re

# The shuffle partitions of the session while the ``plans`` fixture is in use.
SHUFFLE_PARTITIONS = 2


def find_hash_shuffles(plans) -> list[tuple[set[str], str, int]]:
    """The columns, keys and number of tasks of each shuffle by hash."""
    text = re.sub(r"#\d+L?", "", "".join(plans))
    found = re.findall(
        r"Input \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*), (\d+)\)", text
    )
    return [
        (set(columns.split(", ")), keys, int(tasks)) for columns, keys, tasks in found
    ]


def get_sort_input_columns(plans) -> list[set[str]]:
    """The columns that each sort has to hold."""
    text = re.sub(r"#\d+L?", "", "".join(plans))
    found = re.findall(r"\) Sort\b.*\nInput \[\d+\]: \[(.*)\]", text)
    return [set(columns.split(", ")) for columns in found]


def get_scaled_up_shuffle_keys(found) -> set[str]:
    """The keys of the shuffles that got more tasks than the session has."""
    return {keys for _, keys, tasks in found if tasks > SHUFFLE_PARTITIONS}


def get_shuffle_partition_counts(found, key: str, column: str) -> list[int]:
    """The number of tasks of each shuffle by ``key`` that carries ``column``."""
    return [
        tasks for columns, keys, tasks in found if keys == key and column in columns
    ]


def filter_document_shuffles(found) -> list:
    """The shuffles that carry orders with their copies of the payments."""
    return [shuffle for shuffle in found if {"order_number", "payments"} <= shuffle[0]]
