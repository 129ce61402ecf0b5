"""Example user-defined functions. They run on executors and do not use the Spark API."""

import re
from collections.abc import Iterable

import numpy as np
import pandas as pd

from tablegate.functions.status import PENDING, SUCCESS
from tablegate.operators.user_code import Record

CLEANED_SCHEMA = "row_id bigint, scaled double, clean_name string"
NUMBERING_SCHEMA = (
    "file_count bigint, number_count bigint, missing_count bigint, status string"
)

_PART_FILE_PATTERN = re.compile(r"part-([0-9]{5})\.")


def rescale_and_clean(
    rows: pd.DataFrame, factor: float, *, offset: float = 0.0
) -> pd.DataFrame:
    """Rescale each value and normalize each name for comparison (trim spaces, casefold, Unicode NFC)."""
    return pd.DataFrame(
        {
            "row_id": rows["row_id"],
            "scaled": rows["value"].astype("Float64") * factor + offset,
            "clean_name": rows["name"]
            .str.strip(" ")
            .str.casefold()
            .str.normalize("NFC"),
        }
    )


def judge_numbering(files: Iterable[Record]) -> Record:
    """Check that a folder's ``part-NNNNN.`` files are numbered consecutively from 0."""
    file_count, part_numbers = 0, set()
    for file in files:
        file_count += 1
        if match := _PART_FILE_PATTERN.match(file["object_key"].rpartition("/")[2]):
            part_numbers.add(int(match[1]))
    missing_count = max(part_numbers, default=-1) + 1 - len(part_numbers)
    return {
        "file_count": file_count,
        "number_count": len(part_numbers),
        "missing_count": missing_count,
        "status": SUCCESS if part_numbers and not missing_count else PENDING,
    }


def has_no_runt(files: Iterable[Record]) -> bool:
    """Return whether there is at least one file and none is smaller than half the median file size."""
    sizes = np.sort(np.fromiter((file["size"] for file in files), np.int64))
    return len(sizes) > 0 and 4 * int(sizes[0]) >= int(
        sizes[(len(sizes) - 1) // 2]
    ) + int(sizes[len(sizes) // 2])
