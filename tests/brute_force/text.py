"""String and path helpers for the reference implementations."""

import re
from itertools import groupby

SCANNED_EXTENSIONS = (".txt", ".text", ".jpg", ".jpeg", ".png", ".pdf")


def strip(text):
    return (text or "").strip()


def file_name(path):
    return path.split("/")[-1]


def directory(path):
    return path.rpartition("/")[0]


def top_folder(path):
    return directory(path).split("/")[0]


def has_extension(file, *extensions):
    return file.path.lower().endswith(extensions)


def is_image(file):
    return has_extension(file, ".jpg", ".jpeg", ".png")


def is_scanned(path):
    return path.endswith(SCANNED_EXTENSIONS) and not file_name(path).startswith(".")


def extract_first_group(text, patterns, flags=re.IGNORECASE):
    matches = (re.search(pattern, text, flags) for pattern in patterns)
    return next((strip(match[1]) for match in matches if match), "")


def title(text):
    return "".join("".join(run).capitalize() for _, run in groupby(text, str.isalpha))


def sheet_name(name):
    return re.sub(r"[\[\]:*?/\\]", "", name or "")[:31] or "Sheet1"


def standardize_date(value):
    if (
        value is None
        or value.lower() in ("none", "nan", "null")
        or re.search("wex|unknown", value.lower())
    ):
        return ""
    text = strip(value)
    matches = re.findall(r"(\d{1,2})[/.-](\d{1,2})[/.-](\d{2,4})", text)
    matches += [
        parts[::-1]
        for parts in re.findall(r"(\d{4})[/.-](\d{1,2})[/.-](\d{1,2})", text)
    ]
    matches += [
        (day, month, year)
        for day, month, year in re.findall(r"\A(\d\d)(\d\d)(\d{4})\d*\Z", text)
        if int(day) in range(1, 32) and int(month) in range(1, 13)
    ]
    return next(
        (f"{d:0>2}.{m:0>2}.{'20' * (len(y) == 2)}{y}" for d, m, y in matches), text
    )


def standardize_time(value):
    if value is None or re.search("/|wex|unknown", value.lower()):
        return ""
    matches = re.findall(r"(\d{1,2}):(\d{1,2})(?::(\d{1,2}))?", value)
    return next((":".join(f"{part:0>2}" for part in parts) for parts in matches), "")


def standardize_date_and_time(line):
    date = standardize_date(line["invoice_date"])
    time = standardize_time(line["invoice_time"])
    return {**line, "invoice_date": date, "invoice_time": time}


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]
