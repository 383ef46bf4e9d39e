"""JSON numbers as they were written.

Spark's JSON functions read a number before they give it as text, so ``1.50`` comes back as ``1.5`` and ``1e2`` as
``100.0``, and a number can't be told from a string of digits. Marking turns every number and truth value of a JSON text
into a string that begins with a character no text may hold; what was parsed from it can then be told apart and restored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changelane.functions.let import let

#: Unicode keeps this code point out of all text that is exchanged.
MARK = "\ufdd0"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?![0-9.eE+-])"
# Strings are passed over whole, and each match begins where the last one ended: a text that breaks off or holds
# something that is no JSON number stays as it is from there on, and stays unreadable.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9tf-])*+)(' + _NUMBER + "|true|false)"
_MARKED = f'"?{MARK}([0-9.eE+-]++|true|false)"?'


def mark_numbers(text: Column) -> Column:
    return F.regexp_replace(text, _NEXT_NUMBER, f'$1"{MARK}$2"')


def is_marked(text: Column) -> Column:
    """Whether a parsed member was no string, object or array."""
    return text.startswith(MARK)


def restore_numbers(text: Column) -> Column:
    """A parsed member with its numbers as written, also those inside nested JSON text."""
    return F.when(text.contains(MARK), F.regexp_replace(text, _MARKED, "$1")).otherwise(text)


def _one_more(digits: Column) -> Column:
    """The next greater whole number, for digits of any length: nines at the end turn to zeros."""

    def raised(nines: Column) -> Column:
        head = F.left(digits, F.length(digits) - F.length(nines))
        last = F.coalesce(F.right(head, F.lit(1)).try_cast("int"), F.lit(0)) + 1
        rest = F.left(head, F.greatest(F.length(head) - 1, F.lit(0)))
        return F.concat(rest, last.cast("string"), F.repeat(F.lit("0"), F.length(nines)))

    return let(F.regexp_extract(digits, "(9*)$", 1), raised)


def at_scale(number: Column, scale: Column) -> Column:
    """Plain text of a JSON number of any length with exactly ``scale`` digits after the point, rounded half up.

    Numbers with an exponent must fit 38 digits; longer ones give null.
    """

    def rounded(plain: Column) -> Column:
        rest = F.regexp_extract(plain, r"\.([0-9]+)$", 1)
        kept = F.concat(F.regexp_extract(plain, r"^-?([0-9]+)", 1), F.rpad(F.left(rest, scale), scale, "0"))
        up = F.substr(rest, scale + 1, F.lit(1)) >= "5"
        return let(let(kept, lambda k: F.when(up, _one_more(k)).otherwise(k)), lambda digits: F.concat(
            F.when(plain.startswith("-") & digits.rlike("[1-9]"), "-").otherwise(""),
            F.when(scale > 0, F.concat(F.left(digits, F.length(digits) - scale), F.lit("."), F.right(digits, scale))).otherwise(digits)))

    return let(F.when(number.rlike("[eE]"), number.try_cast("decimal(38,18)").cast("string")).otherwise(number), rounded)
