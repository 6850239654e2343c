"""Column expressions that normalize text into a template of words and typed placeholders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract_all,
    replace,
    when,
    zip_with,
)

NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"

# Scripts that are written without spaces between words.
UNSPACED_SCRIPTS = """
    Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue Tai_Tham Tai_Viet
    Javanese Balinese
""".split()
# Japanese length, voicing and iteration marks are letters that belong to no single script.
_UNSPACED = (
    "".join(rf"\p{{Is{script}}}" for script in UNSPACED_SCRIPTS) + "〆〱-〵ーｰﾞﾟ"
)
# All unspaced characters are above U+0DFF, so most letters can skip the script lookup.
_SPACED_LETTER = r"[\p{L}\p{M}&&[\x{0}-\x{DFF}[^" + _UNSPACED + "]]]"

# Matches a run of letters, one letter of an unspaced script with its combining marks, or a number
# with its separators. Punctuation and symbols are skipped.
TOKEN = _SPACED_LETTER + r"++|\p{L}\p{M}*+|[0-9]++(?:[.,/:][0-9]++)*+"

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, temperature and currency.
UNITS = """
    mm cm km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches foot feet ft yard yards mile miles
    mg kg gram grams kilogram kilograms ton tons tonne tonnes ounce ounces oz pound pounds lb lbs
    ml milliliter milliliters liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph degree degrees celsius fahrenheit percent
    cent cents dollar dollars euro euros yen rupee rupees usd eur gbp
""".split()


def tokenize(text: Column) -> Column:
    """Split text into word and number tokens. Null text produces an empty array.

    ``ß`` is normalized to ``ss`` so that a text still matches after being upper-cased.
    """
    normalized = replace(coalesce(text, lit("")), lit("ß"), lit("ss"))
    return regexp_extract_all(normalized, lit(TOKEN), 0)


def build_template(tokens: Column, words: Column) -> Column:
    """Replace numbers, units and names in ``words``, the lower-cased ``tokens``, with placeholders.

    Any word with an uppercase letter counts as a name, even at the start of a sentence. This keeps
    the template of a quoted passage independent of its surrounding context.
    """

    def to_template_token(token: Column, word: Column) -> Column:
        # Digits sort before all letters.
        return (
            when((word < "A") | word.isin(NUMBER_WORDS), NUMBER)
            .when(word.isin(UNITS), UNIT)
            .when(token != word, NAME)
            .otherwise(word)
        )

    return zip_with(tokens, words, to_template_token)


def is_slot(template_token: Column) -> Column:
    """Return whether a template token is a placeholder."""
    return template_token.isin(NUMBER, UNIT, NAME)
