"""Spanish display labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.functions.columns import ColumnOrName, eval_once, built_once
from caseflow.functions.text import strip_accents, trim_whitespace, trimmed_text

# Labels shown where a value is missing or outside the office's area.
NO_GROUP = "Sin grupo"
NO_STAGE = "Sin agrupación"
NO_UNIT = "Sin unidad SGC"
NO_MUNICIPALITY = "Sin municipio"
OUTSIDE_AREA = "Fuera del Área Metropolitana"

# Articles, prepositions and conjunctions that stay lower case inside a title.
MINOR_WORDS = (
    "a",
    "al",
    "de",
    "del",
    "el",
    "en",
    "la",
    "las",
    "los",
    "o",
    "para",
    "por",
    "u",
    "y",
)

# Placeholders that users enter for "no group" and "no municipality".
_NO_GROUP_ALIASES = ("sin grupo", "ninguno", "na", "n/a")
_MISSING_PLACE_MARKERS = ("-", ".", "-.", "-.-")

_LETTER, _GAP = r"[^\s/-]", r"[\s/-]"
# Matches a word and any minor words after it, so only the first character of each match needs capitalizing.
_PHRASE_PATTERN = rf"(?U){_LETTER}++(?:{_GAP}++(?:{'|'.join(MINOR_WORDS)})(?!{_LETTER}))*+{_GAP}*+|{_GAP}++"
_PLACE_CODE_PATTERN = r"(?U)\A[Mm][0-9]+\s*[-–—:]\s*"
_LEADING_YEAR_PATTERN = r"(?U)\A[0-9]{4}\s*[-–]\s*+(?!\z)"


@built_once
def title_es(text: ColumnOrName) -> Column:
    """Convert to Spanish title case, preserving word separators (whitespace, '/', '-'); null if null or blank."""
    phrases = F.regexp_extract_all(
        F.lower(trimmed_text(text)), F.lit(_PHRASE_PATTERN), 0
    )
    return F.array_join(F.transform(phrases, _capitalize), "")


def _capitalize(phrase: Column) -> Column:
    return F.concat(F.upper(F.substring(phrase, 1, 1)), F.substr(phrase, F.lit(2)))


def label_stage(text: ColumnOrName) -> Column:
    """Format a workflow stage in title case, defaulting to ``NO_STAGE``."""
    return F.coalesce(title_es(text), F.lit(NO_STAGE))


def label_unit(text: ColumnOrName) -> Column:
    """Format a unit in title case, defaulting to ``NO_UNIT``."""
    return F.coalesce(title_es(text), F.lit(NO_UNIT))


@built_once
def label_group(text: ColumnOrName) -> Column:
    """Format a year-and-permit label in title case, mapping missing values and "no group" aliases to ``NO_GROUP``."""
    normalized = F.translate(F.lower(strip_accents(trim_whitespace(text))), "_", " ")
    return F.coalesce(
        F.when(~normalized.isin(*_NO_GROUP_ALIASES), title_es(text)), F.lit(NO_GROUP)
    )


def group_family(label: ColumnOrName) -> Column:
    """Strip the leading year from a label so the same permit can be compared across years."""
    return F.regexp_replace(label, _LEADING_YEAR_PATTERN, "")


@built_once
def place_key(text: ColumnOrName) -> Column:
    """Build the lookup key for a place's official name: lowercase, without code prefix or accents."""
    return eval_once(_strip_place_code(text), lambda name: F.lower(strip_accents(name)))


def label_municipality(
    text: ColumnOrName, key: Column, official_name: Column
) -> Column:
    """Return the canonical label of a coded or misspelt place, given its key and official name (if any); never null."""
    name = _strip_place_code(text)
    is_blank = ((key == "") & (name == "")) | F.replace(key, F.lit(" ")).isin(
        *_MISSING_PLACE_MARKERS
    )
    return (
        F.when(key.contains("fuera") & key.contains("metropolitana"), OUTSIDE_AREA)
        .when(is_blank, NO_MUNICIPALITY)
        .otherwise(F.coalesce(official_name, title_es(name)))
    )


def _strip_place_code(text: ColumnOrName) -> Column:
    return F.regexp_replace(
        trim_whitespace(F.coalesce(text, F.lit(""))), _PLACE_CODE_PATTERN, ""
    )
