"""Row-by-row Python reference implementation of the record processing rules, used to verify the Spark jobs."""

import hashlib
import json
import math
import re
from datetime import datetime

_DATE_PATTERN = r"(?P<year>\d{4})-(?P<month>\d\d?)-(?P<day>\d\d?)"
_TIME_PATTERN = r"(?P<hour>\d\d?):(?P<minute>\d\d?):(?P<second>\d\d?)"
_SALE_DATE_PATTERNS = (
    f"{_DATE_PATTERN}([T ]{_TIME_PATTERN})?",
    f"{_DATE_PATTERN}T{_TIME_PATTERN}Z",
    f"{_DATE_PATTERN.replace('-', '/')} {_TIME_PATTERN}",
    r"(?P<month>\d\d?)-(?P<day>\d\d?)-(?P<year>\d{4})",
)
_JOIN_DATE_PATTERNS = tuple(
    pattern.replace(r"\d?", r"\d")
    for pattern in (
        f"{_DATE_PATTERN}(T{_TIME_PATTERN}Z)?",
        _DATE_PATTERN.replace("-", "/"),
    )
)


def parse_json(text: str | None) -> object:
    """Parse JSON strictly, returning None if the text is missing or malformed."""
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None


def cents(amount: float) -> float:
    return round(amount * 100) / 100


def number(value: object) -> float | None:
    text = _to_text(value) or ""
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII):
        return None
    return float(text) if math.isfinite(float(text)) else None


def clean_sale(payload: str | None) -> dict:
    """Return a payload's cleaned fields and its ``reject_reason``, which is None for a valid sale."""
    raw_record = _as_dict(parse_json(payload))
    product = _as_dict(raw_record.get("product"))
    text_fields = {
        "transaction_id": _strip_text(raw_record.get("transaction_id")),
        "customer_id": _strip_text(raw_record.get("customer_id")).upper(),
        "product_id": _strip_text(product.get("id")).upper(),
        "product_name": _strip_text(product.get("name")),
        "product_category": _strip_text(product.get("category")),
    }
    price = cents(number(product.get("price")) or 0)
    quantity = number(raw_record.get("quantity")) or 0
    discount = (
        0.0 if raw_record.get("discount") is None else number(raw_record["discount"])
    )
    timestamp = _parse_timestamp(
        _strip_text(raw_record.get("date")), _SALE_DATE_PATTERNS
    )
    region = _strip_text(raw_record.get("region")).capitalize()

    reasons = [f"missing {field}" for field, value in text_fields.items() if not value]
    reasons += ["invalid price (null or <= 0)"] * (price <= 0)
    reasons += ["invalid quantity (null or <= 0)"] * (quantity <= 0)
    reasons += ["non-integer quantity"] * (quantity != int(quantity))
    reasons += ["invalid discount (not 0-1)"] * (
        discount is None or not 0 <= discount <= 1
    )
    reasons += ["unparseable date"] * (timestamp is None)
    reasons += ["invalid region"] * (region not in ("North", "South", "East", "West"))
    parsed_fields = {
        "quantity": int(quantity),
        "unit_price": price,
        "discount": discount,
        "transaction_date": timestamp,
    }
    return (
        text_fields
        | parsed_fields
        | {"region": region, "reject_reason": "; ".join(reasons) or None}
    )


def add_amounts_and_hash(sale: dict) -> dict:
    """Add the gross, discount and net amounts and the row hash to a valid, cleaned sale."""
    gross_amount = cents(sale["quantity"] * sale["unit_price"])
    discount_amount = cents(gross_amount * sale["discount"])
    field_templates = (
        "{customer_id} {product_id} {product_name} {product_category} {quantity}"
    )
    field_templates += " {unit_price:.2f} {discount:.4f} {transaction_date} {region}"
    json_values = (
        json.dumps(template.format(**sale), ensure_ascii=False)
        for template in field_templates.split()
    )
    digest = hashlib.sha256(f"[{','.join(json_values)}]".encode()).hexdigest()
    amounts = {
        "gross_amount": gross_amount,
        "discount_amount": discount_amount,
        "net_amount": cents(gross_amount - discount_amount),
    }
    return sale | amounts | {"row_hash": digest}


def validate_sales_feed(feed: list[dict]) -> list[dict]:
    """Clean and validate every feed row in load order. Accepted rows have amounts, a hash and no reject reason."""
    seen_keys, results = set(), []
    for row in sorted(feed, key=lambda row: (row["source_file"], row["record_id"])):
        sale = row | clean_sale(row["payload"])
        key = (sale["source_file"], sale["transaction_id"])
        if not sale["reject_reason"] and key in seen_keys:
            sale["reject_reason"] = "duplicate transaction_id within file"
        if not sale["reject_reason"]:
            seen_keys.add(key)
            sale = add_amounts_and_hash(sale)
        results.append(sale)
    return results


def load(feed: list[dict], facts: list[dict]) -> list[dict]:
    """Upsert the accepted feed records in load order and return the resulting fact rows."""
    facts_by_id = {fact["transaction_id"]: fact for fact in facts}
    for sale in validate_sales_feed(feed):
        if (
            not sale["reject_reason"]
            and facts_by_id.get(sale["transaction_id"], {}).get("row_hash")
            != sale["row_hash"]
        ):
            facts_by_id[sale["transaction_id"]] = sale
    return list(facts_by_id.values())


def validate_customers(files: list[dict]) -> list[dict]:
    """Clean and validate every record of the readable files in order.

    Each result holds the raw record under ``sent``, the cleaned fields and an ``error_reason`` (None if valid).
    """
    results = []
    for file in sorted(files, key=lambda file: file["file_id"]):
        records = parse_json(file["file_text"])
        if isinstance(records, list) and all(
            isinstance(record, dict) for record in records
        ):
            file_metadata = {"file_id": file["file_id"], "file_name": file["file_name"]}
            for row_num, raw_record in enumerate(records, start=1):
                results.append(
                    {
                        **file_metadata,
                        "source_row_num": row_num,
                        **_clean_customer(raw_record),
                    }
                )
    return results


def _clean_customer(raw_record: dict) -> dict:
    customer_id = _strip_text(raw_record.get("customer_id"), " ")
    email = _strip_text(raw_record.get("email"), " ")
    points = (
        0 if raw_record.get("loyalty_points") is None else raw_record["loyalty_points"]
    )
    if type(points) is not int or not -(2**63) <= points < 2**63:
        reason = "Invalid loyalty_points type/value"
    elif not customer_id:
        reason = "Missing customer_id"
    elif points < 0:
        reason = "Negative loyalty points"
    elif email and (len(email) > 254 or email.find("@") < 1 or "." not in email):
        reason = "Invalid email"
    else:
        reason = "Overlong customer_id" if len(customer_id) > 20 else None
    joined_at = _parse_timestamp(
        _to_text(raw_record.get("join_date")) or "", _JOIN_DATE_PATTERNS
    )
    raw_id = _to_text(raw_record.get("customer_id"))
    return {
        "sent": raw_record,
        "sent_id": raw_id and raw_id[:20],
        "error_reason": reason,
        "customer_id": customer_id,
        "customer_name": _strip_text(raw_record.get("customer_name"), " ")[:100]
        or "Unknown",
        "email": email or None,
        "region": _strip_text(raw_record.get("region"), " ") or "Unknown",
        "join_date": joined_at and joined_at.date(),
        "loyalty_points": points,
    }


def _as_dict(value: object) -> dict:
    return value if isinstance(value, dict) else {}


def _to_text(value: object) -> str | None:
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=",:")
    )


def _strip_text(value: object, characters: str | None = None) -> str:
    return (_to_text(value) or "").strip(characters)


def _parse_timestamp(text: str, patterns: tuple[str, ...]) -> datetime | None:
    for match in filter(
        None, (re.fullmatch(pattern, text, re.ASCII) for pattern in patterns)
    ):
        try:
            return datetime(
                **{field: int(digits) for field, digits in match.groupdict("0").items()}
            )
        except ValueError:
            return None
    return None
