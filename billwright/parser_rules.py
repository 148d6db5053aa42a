"""Configuration for the rule-based parser: label patterns, section markers and limits.

Patterns are Java regular expressions that capture the value in group 1. Within a list, the first
matching pattern is used. Override a setting with ``ParserRules(tax=(r"MwSt\\s*(\\S+)",))``.

The defaults use two optimizations that do not affect matches: a lookahead on the labels' first letters, and
the possessive quantifier ``*+``, which also prevents a regex stack overflow on long lists of numbers.
"""

from dataclasses import dataclass

# An email address is `[^\s,]+@[^\s,]+\.[^\s,]+`, and its shortest label is the letter E. These equivalent
# patterns avoid excessive backtracking on very long tokens, such as an attachment pasted into an email.
_EMAIL_ADDRESS = r"([^\s,][^\s,@]*+@[^\s,][^\s,.]*+\.[^\s,]+)"
_WORD_START = r"(?<![^\s,])"
_FIRST_OR_LAST_E = rf"(?:{_WORD_START}[^\s,E]*+E|E(?=:?\s))"


@dataclass(frozen=True)
class ParserRules:
    """Parser settings, defaulting to the labels and markers common on English-language invoices."""

    # Letterhead: number of name lines, maximum number of address lines, and labels that end the address.
    name_lines: int = 1
    address_lines: int = 5
    address_end_markers: tuple[str, ...] = ("Tel:", "Fax:", "Email:")

    # Supplier contact details.
    telephone: tuple[str, ...] = (
        r"Tel(?:ephone)?:?\s*([0-9+()\s-]+)",
        r"Phone:?\s*([0-9+()\s-]+)",
        r"T:?\s*([0-9+()\s-]+)",
    )
    fax: tuple[str, ...] = (
        r"Fax:?\s*([0-9+()\s-]+)",
        r"F:?\s*([0-9+()\s-]+)",
    )
    email: tuple[str, ...] = (
        r"Email:?\s*" + _EMAIL_ADDRESS,
        r"E-?mail:?\s*" + _EMAIL_ADDRESS,
        _FIRST_OR_LAST_E + r":?\s*" + _EMAIL_ADDRESS,
        _WORD_START + _EMAIL_ADDRESS,
    )

    # Customer block: letterhead end markers, invoice body start markers, and patterns for labelled blocks.
    letterhead_end_markers: tuple[str, ...] = ("Email:", "Fax:", "Tel:", "VAT Reg")
    letterhead_min_lines: int = 4
    invoice_start_markers: tuple[str, ...] = ("INVOICE", "Invoice", "Date:")
    customer: tuple[str, ...] = (
        r"(?:Customer|Client|(?:Bill|Ship|Deliver|Sold) To|Recipient)(?:\s*:|\s+Information\s*:)?"
        r"(.*?)(?=Invoice\s|Date\s|Order\s|Delivery|Payment)",
        r"(?:Customer|Client|(?:Bill|Ship|Deliver|Sold) To|Recipient)[:\s]*([^\n]+(?:\n[^\n]+){0,5})",
    )

    # Header fields.
    invoice_number: tuple[str, ...] = (
        r"Invoice\s*(?:#|No|Number|Reference)(?:\s*:|\.)?\s*([A-Za-z0-9/-]+)",
        r"Invoice:?\s*([A-Za-z0-9/-]+)",
        r"INV(?:OICE)?\s*+(?:#|No|Number)?(?:\s*:|\.)?\s*([A-Za-z0-9/-]+)",
    )
    invoice_date: tuple[str, ...] = (
        r"Date:?\s*(\d{1,2}[/.-]\d{1,2}[/.-]\d{2,4})",
        r"Date:?\s*(\d{1,2}(?:st|nd|rd|th)?\s+(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]*"
        r"[\s,]*\d{2,4})",
        r"Date:?\s*((?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]*\s+\d{1,2}(?:st|nd|rd|th)?"
        r"[\s,]*\d{2,4})",
    )
    po_number: tuple[str, ...] = (
        r"(?=[PO])(?:Purchase\s*Order|PO|P\.O\.|Order)\s*+(?:#|No|Number|Reference)?(?:\s*:|\.)?\s*([A-Za-z0-9/-]+)",
    )

    # Invoice totals.
    subtotal: tuple[str, ...] = (
        r"(?=[ST])(?:Sub[- ]?total|Total before tax):?\s*+(?:£|\$|€|USD|GBP|EUR)?\s*(\d+(?:,\d+)*+(?:\.\d+)?)",
    )
    tax: tuple[str, ...] = (
        r"(?=[VTGH])(?:VAT|Tax|GST|HST):?\s*+(?:£|\$|€|USD|GBP|EUR)?\s*(\d+(?:,\d+)*+(?:\.\d+)?)",
    )
    total: tuple[str, ...] = (
        r"(?=[TGAB])(?:Total|Grand Total|Amount Due|Balance Due):?\s*+(?:£|\$|€|USD|GBP|EUR)?\s*"
        r"(\d+(?:,\d+)*+(?:\.\d+)?)",
    )

    # Item table. Stop words and headings are matched against the uppercased line.
    item_min_words: int = 3
    item_stop_words: tuple[str, ...] = ("TOTAL", "VAT")
    item_headings: tuple[str, ...] = (
        r"QTY\s+DESCRIPTION\s+(?:UNIT\s+)?PRICE\s+AMOUNT",
        r"(?:QTY|QUANTITY)\s+ITEM\s+(?:UNIT\s+)?PRICE(?:\s+DISC)?\s+AMOUNT",
    )

    # First line of an item. These patterns are case-sensitive.
    quantity: tuple[str, ...] = (r"^(\d+(?:\.\d+)?)\s", r"^(\d+)__")
    vat_code: str = r"[A-Z][0-9A-Z]"

    # Continuation lines of an item.
    batch: tuple[str, ...] = (r"(?:Batch|Lot)(?:\s+No)?[\s.:]*([\w-]+)",)
    expiry: tuple[str, ...] = (
        r"(?:Expiry|Expiration|Exp|Expiry Date|Expiration Date)[\s.:]*([\d/.-]+)",
        r"(?:Expiry|Expiration|Exp|Expiry Date|Expiration Date)[\s.:]*"
        r"((?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]*[\s.]*\d{1,2}[\s,]*\d{2,4})",
    )


DEFAULT_RULES = ParserRules()
