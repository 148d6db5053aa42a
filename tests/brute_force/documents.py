"""Brute-force reference implementations of text assembly, layout profiling and supplier detection."""

import re
from collections import Counter
from functools import cache

from tests.brute_force.text import (
    directory,
    edit_distance,
    file_name,
    has_extension,
    is_image,
    strip,
    top_folder,
)
from tests.support import group_by_key


@cache
def pages_by_file(data):
    unique_pages = {(page.file_id, page.page_no): page for page in data.page_reads}
    return group_by_key(
        (unique_pages[key] for key in sorted(unique_pages)), lambda page: page.file_id
    )


def get_image_transcript(data, file):
    return "".join(
        strip(page.vision_text) for page in pages_by_file(data)[file.file_id][:1]
    )


@cache
def texts(data):
    documents = []
    for file in data.invoice_files:
        pages = pages_by_file(data)[file.file_id]
        if has_extension(file, ".txt", ".text"):
            documents.append((file, "text", file.text))
        elif is_image(file):
            documents.append((file, "vision", get_image_transcript(data, file)))
        elif has_extension(file, ".pdf"):
            native = "".join(page.native_text or "" for page in pages)
            backup = "".join(page.backup_text or "" for page in pages)
            ocr = "".join(
                "\n".join(
                    line["text"]
                    for line in page.ocr_lines
                    if line and line["text"] is not None
                )
                + "\n\n"
                for page in pages
                if page.ocr_lines is not None
            )
            non_blank = [
                (source, text)
                for source, text in (("native", native), ("backup", backup))
                if strip(text)
            ]
            documents.append((file, *[*non_blank, ("ocr", ocr)][0]))
    return [(file, source, text) for file, source, text in documents if text]


def assemble_document_text(data):
    return [
        {"file_id": file.file_id, "source": source, "text": text}
        for file, source, text in texts(data)
    ]


def split_text(
    text,
    limit=12_000,
    heading_words=("qty", "quantity", "units", "shipped"),
    continuation_starts=("batch", "lot", "exp"),
):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text) or [""]
    header_ends = (
        line_no
        for line_no, line in enumerate(lines, 1)
        if "".join(line.lower().split()[:1]) in heading_words
    )
    header = "".join(lines[: next(header_ends, 0)])
    blocks = lines[:1]
    for line in lines[1:]:
        is_continuation = not line.strip() or line.strip().lower().startswith(
            continuation_starts
        )
        blocks[-1:] = [blocks[-1] + line] if is_continuation else [blocks[-1], line]
    chunks = [["", blocks[0]]]
    for block in blocks[1:]:
        if len("".join(chunks[-1]) + block) <= limit:
            chunks[-1][1] += block
        else:
            chunks.append([header * (2 * len(header) <= limit), block])
    return chunks


def collect_scan_texts(data):
    scanned_pages = [
        (
            directory(file.path),
            file_name(file.path),
            page.page_no,
            file.file_id,
            strip(page.vision_text),
        )
        for file in data.invoice_files
        if is_image(file) or has_extension(file, ".pdf")
        for page in pages_by_file(data)[file.file_id][: 1 if is_image(file) else None]
        if strip(page.vision_text)
    ]
    for name, pages in group_by_key(
        scanned_pages, lambda page: file_name(page[0])
    ).items():
        last_directory = max(pages)[0]
        for index, (_, _, page_no, file_id, content) in enumerate(
            sorted(p for p in pages if p[0] == last_directory)
        ):
            yield {
                "dir_name": name,
                "content_index": index,
                "file_id": file_id,
                "page_no": page_no,
                "content": content,
            }


def _find_header_candidates(text):
    lines = enumerate(map(strip, text.split("\n")))
    return [
        (i, line)
        for i, line in lines
        if len(line.split()) in range(3, 11) and any(map(str.isalpha, line.split()))
    ]


def _profile_text(text):
    return {
        "line_count": text.count("\n") + 1,
        "preview": text[:1000].replace("\n", "\\n"),
        "header_lines": "\n".join(
            f"Line {i}: {line}" for i, line in _find_header_candidates(text)[:10]
        ),
    }


def text_layout_profile(data):
    for file in data.invoice_files:
        if file.text is not None:
            text = strip(file.text)
            counts = {
                "char_count": len(text),
                "candidate_count": len(_find_header_candidates(text)),
            }
            yield {"file_id": file.file_id, **counts, **_profile_text(text)}


def analyze_folder_formats(data):
    pdfs = [
        file
        for file in data.invoice_files
        if file.path.count("/") == 1 and has_extension(file, ".pdf")
    ]
    for folder, files in group_by_key(pdfs, lambda file: top_folder(file.path)).items():
        sample = min(files, key=lambda file: file.path)
        text = strip(
            "".join(
                page.native_text or "" for page in pages_by_file(data)[sample.file_id]
            )
        )
        yield {
            "top_folder": folder,
            "pdf_count": len(files),
            "sample_file": file_name(sample.path),
            **_profile_text(text),
        }


def frequent_header_lines(data):
    for folder, documents in group_by_key(
        texts(data), lambda document: top_folder(document[0].path)
    ).items():
        counts = Counter()
        for _, _, text in documents:
            counts.update(
                {" ".join(line.split()) for _, line in _find_header_candidates(text)}
            )
        for rank, line in enumerate(
            sorted(counts, key=lambda line: (-counts[line], line))[:10], 1
        ):
            yield {
                "top_folder": folder,
                "place": rank,
                "header_line": line,
                "file_count": counts[line],
                "share": counts[line] / len(documents),
            }


def _get_supplier_rules(data, applies_to):
    return sorted(
        (rule for rule in data.supplier_rules if rule.applies_to == applies_to),
        key=lambda r: r.rule_id,
    )


def _normalize_file_name(file):
    return file_name(file.path).lower().replace(" ", "_")


def by_name(data, file):
    name = _normalize_file_name(file)
    return next(
        (
            rule.supplier_type
            for rule in _get_supplier_rules(data, "name")
            if rule.pattern in name
        ),
        "unknown",
    )


@cache
def _hits(data, text):
    return [
        rule
        for rule in _get_supplier_rules(data, "content")
        if text and re.search(rule.pattern, text, re.IGNORECASE)
    ]


def by_content(data, text):
    scores = Counter(rule.supplier_type for rule in _hits(data, text))
    candidates = [
        "unknown",
        *(rule.supplier_type for rule in _get_supplier_rules(data, "content")),
    ]
    best_match = max(candidates, key=scores.__getitem__)
    return best_match, scores[best_match]


def supplier_by_content(data):
    for file in data.invoice_files:
        supplier_type, score = by_content(data, file.text)
        yield {"file_id": file.file_id, "supplier_type": supplier_type, "score": score}


def resolve_supplier(data):
    for file, _, text in texts(data):
        name_match, content_match = by_name(data, file), by_content(data, text)[0]
        candidates = [("hint", file.supplier_hint)] if file.supplier_hint else []
        candidates += [
            pair
            for pair in (("name", name_match), ("content", content_match))
            if pair[1] != "unknown"
        ]
        decided_by, supplier_type = [*candidates, ("none", "unknown")][0]
        yield {
            "file_id": file.file_id,
            "supplier_type": supplier_type,
            "decided_by": decided_by,
            "by_name": name_match,
            "by_content": content_match,
            "conflict": len({name_match, content_match} - {"unknown"}) == 2,
        }


def supplier_rule_hits(data):
    for rule in _get_supplier_rules(data, "content"):
        matched_texts = [
            file.text for file in data.invoice_files if rule in _hits(data, file.text)
        ]
        yield {
            "rule_id": rule.rule_id,
            "supplier_type": rule.supplier_type,
            "hit_count": len(matched_texts),
            "sole_count": sum(len(_hits(data, text)) == 1 for text in matched_texts),
            "lost_count": sum(
                by_content(data, text)[0] != rule.supplier_type
                for text in matched_texts
            ),
        }


def misspelled_supplier_names(data):
    rules = _get_supplier_rules(data, "name")
    for file in data.invoice_files:
        name = _normalize_file_name(file)
        if any(rule.pattern in name for rule in rules):
            continue
        substrings = {
            name[start:end]
            for start in range(len(name))
            for end in range(start, len(name) + 1)
        }
        fuzzy_matches = [
            rule
            for rule in rules
            if len(rule.pattern) >= 5
            and any(
                abs(len(substring) - len(rule.pattern)) <= 1
                and len(set(rule.pattern) - set(substring)) <= 1
                and edit_distance(substring, rule.pattern) == 1
                for substring in substrings
            )
        ]
        if fuzzy_matches:
            yield {
                "file_id": file.file_id,
                "rule_id": fuzzy_matches[0].rule_id,
                "supplier_type": fuzzy_matches[0].supplier_type,
                "supplier_count": len({rule.supplier_type for rule in fuzzy_matches}),
            }
