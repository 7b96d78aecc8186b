"""Plain-Python models of the shop's request handling, applied one request at a time.

They follow the services' rules literally and serve as brute-force checks of
the Spark operators on small tables.
"""

from __future__ import annotations

import json
import re

INT64 = 2 ** 63


def replay_commands(rows, start_status: dict[int, str]):
    """{seq: (order_id, ok, error, status_after)} for commands applied in seq order."""
    state = dict(start_status)
    out = {}
    for seq, action, body in sorted(rows):
        try:
            data = json.loads(body)
        except ValueError:
            data = {}
        oid = data.get("id", "") if isinstance(data, dict) else ""
        parsed = int(oid) if isinstance(oid, int) and -INT64 <= oid < INT64 else None
        if not oid:
            out[seq] = (parsed, False, "Missing order id.", state.get(parsed))
            continue
        if not isinstance(oid, int) or oid < 0 or oid not in state:
            out[seq] = (parsed, False, "Invalid order id.", state.get(parsed))
            continue
        need, becomes = ("CREATED", "PENDING") if action == "pick_up" else ("PENDING", "COMPLETE")
        if state[oid] != need:
            out[seq] = (parsed, False, "Invalid order id.", state[oid])
            continue
        state[oid] = becomes
        out[seq] = (parsed, True, None, becomes)
    return out, state


def fold(text: str) -> str:
    """Case and accent folding of names (decomposed accents removed, lower-cased)."""
    import unicodedata
    out = []
    for ch in text:
        parts = unicodedata.normalize("NFKD", ch)
        base = [c for c in parts if not unicodedata.combining(c)]
        out.append(base[0] if len(base) == 1 and len(parts) > 1 else ch)
    return "".join(out).lower()


def catalog_records(content):
    """[(line_no, fields)] of one uploaded file, or None when it is missing or not UTF-8."""
    if content is None:
        return None
    try:
        text = bytes(content).decode("utf-8")
    except UnicodeDecodeError:
        return None
    records, at = [], 0
    while at < len(text):
        fields, blank = [], re.match(r"\r?\n", text[at:])
        while not blank:
            field = ""
            if text[at:at + 1] == '"':
                at += 1
                while at < len(text) and (text[at] != '"' or text[at + 1:at + 2] == '"'):
                    field += text[at]
                    at += 1 + (text[at] == '"')
                at += 1
            while at < len(text) and text[at] not in ",\n" and text[at:at + 2] != "\r\n":
                field += text[at]
                at += 1
            fields.append(field)
            if text[at:at + 1] != ",":
                break
            at += 1
        records.append((len(records), fields))
        at += 2 if text[at:at + 2] == "\r\n" else 1
    return records


def price_ok(text: str) -> bool:
    try:
        value = float(text)
    except ValueError:
        return False
    return not value <= 0


def import_catalog(uploads, products, categories, next_ids):
    """In-order import. Returns (outcome, new_products, new_categories, links)."""
    names = {fold(n) for n in products}
    cat_ids: dict[str, int] = {}
    for cid, cname in sorted(categories):
        cat_ids.setdefault(fold(cname), cid)
    next_product, next_category, next_link = next_ids
    outcome, new_products, new_categories, links = {}, [], [], []
    for upload_id, content in sorted(uploads, key=lambda u: u[0]):
        records = catalog_records(content)
        if records is None:
            outcome[upload_id] = (False, "Field file is missing.", 0, 0)
            continue
        fails = []
        for n, f in records:
            if len(f) != 3:
                fails.append((1, n, f"Incorrect number of values on line {n}."))
                continue
            if not price_ok(f[2]):
                fails.append((2, n, f"Incorrect price on line {n}."))
            if fold(f[1]) in names:
                fails.append((3, n, f"Product {f[1]} already exists."))
            if len(f[1]) > 256:
                fails.append((4, n, f"Name too long on line {n}."))
        if fails:
            outcome[upload_id] = (False, min(fails)[2], 0, 0)
            continue
        created = 0
        for n, (cats, name, price) in records:
            next_product += 1
            tokens = cats.split("|")
            new_products.append((upload_id, n, next_product, name, float(price.replace("_", "")),
                                 tokens))
            names.add(fold(name))
            for token in tokens:
                key = fold(token)
                if key not in cat_ids:
                    next_category += 1
                    cat_ids[key] = next_category
                    new_categories.append((token, next_category, upload_id, n))
                    created += 1
                next_link += 1
                links.append((next_link, next_product, cat_ids[key]))
        outcome[upload_id] = (True, None, len(records), created)
    return outcome, new_products, new_categories, links
