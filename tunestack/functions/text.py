"""Column expressions for matching keys, file names and paths.

Every function here maps Columns to a Column built only from Spark's
built-in functions, so it runs inside whole-stage code generation on the
executors and never calls back into Python.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters that do not decompose into an ASCII letter plus marks, spelled out
# as the transliteration a reader expects.
LATIN_EXPANSIONS = {
    "ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE",
    "ø": "o", "Ø": "O", "đ": "d", "Đ": "D", "ð": "d", "Ð": "D",
    "ł": "l", "Ł": "L", "þ": "th", "Þ": "Th", "ħ": "h", "Ħ": "H",
    "ı": "i", "ŀ": "l", "Ŀ": "L", "ŧ": "t", "Ŧ": "T", "ŋ": "ng", "Ŋ": "Ng",
    "ſ": "s", "ĳ": "ij", "Ĳ": "IJ", "ƒ": "f", "ƀ": "b", "ɨ": "i",
}

# Code point ranges of the Latin letters with diacritics: Latin-1
# Supplement, Latin Extended-A and -B, and Latin Extended Additional.
_LATIN_RANGES = ((0x00C0, 0x0250), (0x1E00, 0x1F00))


def _latin_fold_table() -> tuple[str, str, dict[str, str]]:
    """Derive the one-to-one and one-to-many folds of Latin letters.

    A letter folds to the ASCII letters left after canonical decomposition
    and removal of combining marks; the letters in LATIN_EXPANSIONS are
    added by hand.
    """
    src, dst = [], []
    multi = dict(LATIN_EXPANSIONS)
    for lo, hi in _LATIN_RANGES:
        for code in range(lo, hi):
            ch = chr(code)
            if ch in multi or "LATIN" not in unicodedata.name(ch, ""):
                continue
            base = "".join(c for c in unicodedata.normalize("NFD", ch)
                           if not unicodedata.combining(c))
            if base == ch or not base.isascii() or not base.isalpha():
                continue
            if len(base) == 1:
                src.append(ch)
                dst.append(base)
            else:
                multi[ch] = base
    for ch, rep in list(multi.items()):
        if len(rep) == 1:
            src.append(ch)
            dst.append(rep)
            del multi[ch]
    return "".join(src), "".join(dst), multi


FOLD_FROM, FOLD_TO, FOLD_MULTI = _latin_fold_table()

# Latin spellings of Cyrillic and Greek letters.
CYRILLIC = ("абвгдезийклмнопрстуфыэъь", "abvgdeziiklmnoprstufye  ")
CYRILLIC_EXPANSIONS = {"ё": "io", "ж": "zh", "х": "kh", "ц": "ts", "ч": "ch", "ш": "sh", "щ": "shch", "ю": "iu", "я": "ia"}
GREEK = ("αβγδεζηικλμνοπρσςτυω", "abgdezeiklmnoprsstuo")
GREEK_EXPANSIONS = {"θ": "th", "ξ": "x", "φ": "ph", "χ": "kh", "ψ": "ps"}

# Cyrillic, Greek with its accented letters, and the ohm sign, which is an omega.
_OTHER_SCRIPTS = r"[\x{0370}-\x{04FF}\x{1F00}-\x{1FFF}\x{2126}]"


def _plain_letters() -> tuple[dict[str, str], dict[str, str]]:
    """Small letters without Greek accents for Cyrillic and Greek letters, and composed letters for Cyrillic pairs.

    Marks belong to a Cyrillic letter (й is not и), so a letter followed by a
    mark becomes the composed letter where there is one.
    """
    plain, composed = {}, {}
    for code in (*range(0x0370, 0x0500), *range(0x1F00, 0x2000), 0x2126):
        ch = chr(code)
        small, parts = ch.lower(), unicodedata.normalize("NFD", ch.lower())
        if "GREEK" in unicodedata.name(parts[0], "") and unicodedata.category(parts[0]) == "Ll":
            small = parts[0]
        elif len(parts) == 2 and "CYRILLIC" in unicodedata.name(parts[0], ""):
            composed[parts] = small
        if small != ch and len(small) == 1:
            plain[ch] = small
    return plain, composed


PLAIN_LETTERS, COMPOSED_CYRILLIC = _plain_letters()
#: A letter that `latin_letters` spells in Latin, in a text without capitals.
SPELLED_LETTER = "[" + "".join(sorted({
    *CYRILLIC[0], *CYRILLIC_EXPANSIONS, *GREEK[0], *GREEK_EXPANSIONS,
    *(ch for ch, small in PLAIN_LETTERS.items() if ch.islower() and small in GREEK[0])})) + "]"

# Combining diacritical marks that follow a Latin letter (decomposed text).
LATIN_MARKS = r"(\p{IsLatin})[\x{0300}-\x{036F}]+"
# Dash punctuation and the minus sign, all read as a hyphen.
DASHES = r"[\p{Pd}\x{2212}]"
# '(feat. ...)' up to the nearest closing bracket, any case.
FEAT = r"(?is)\(feat\..*?\)"
# A hyphen, optional spaces and a version word, to the end of the text.
VERSION_TAIL = r"(?isU)-\s*(remaster|remix|edit|mix).*"
# Anything that is neither a letter nor a digit, in any script.
NON_ALNUM = r"[^\p{L}\p{N}]+"
# Characters that are not allowed in file names.
ILLEGAL_PATH_CHARS = r'[<>:"/\\|?*]'
# Any character outside ASCII.
NON_ASCII = r"[^\x00-\x7F]"
# Leading or trailing Unicode white space.
EDGE_SPACE = r"(?U)^\s+|\s+$"
# Text that starts and ends with something else.
NO_EDGE_SPACE = r"(?Us)\A\S(?:.*\S)?\z"
# ASCII words with single spaces between them: such a text is its own matching key, but for capitals.
PLAIN_WORDS = r"\A[A-Za-z0-9]++(?: [A-Za-z0-9]++)*+\z"

AUDIO_SUFFIXES = ("mp3", "flac", "m4a", "aac", "ogg", "wav", "aiff")
INGEST_SUFFIXES = ("mp3", "flac", "m4a", "aac", "ogg", "wav")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


_BUILT: dict = {}


def _reused(fn):
    """Reuse the expression built for the same column names in this session.

    Building a long expression costs one JVM call per node; a Column is an
    unresolved expression, so one built for plain names can serve every
    DataFrame of the same SparkContext.
    """
    def wrapper(*args):
        if not all(isinstance(a, str) for a in args):
            return fn(*args)
        from pyspark import SparkContext
        key = (SparkContext._active_spark_context.applicationId, fn.__name__, args)
        if key not in _BUILT:
            _BUILT[key] = fn(*args)
        return _BUILT[key]
    wrapper.__name__, wrapper.__doc__ = fn.__name__, fn.__doc__
    return wrapper


def strip(c) -> Column:
    """Remove leading and trailing Unicode white space (not only spaces)."""
    src = _col(c)
    return F.when(src.rlike(NO_EDGE_SPACE), src).otherwise(F.regexp_replace(src, EDGE_SPACE, ""))


@_reused
def ascii_fold(c) -> Column:
    """Drop diacritics from Latin letters, composed or decomposed; case kept.

    Letters of other scripts are left alone.
    """
    src = _col(c)
    out = F.regexp_replace(src, LATIN_MARKS, "$1")
    out = F.translate(out, FOLD_FROM, FOLD_TO)
    for ch, rep in FOLD_MULTI.items():
        out = F.replace(out, F.lit(ch), F.lit(rep))
    # Most text is plain ASCII; skip the folding work for it.
    return F.when(src.rlike(NON_ASCII), out).otherwise(src)


@_reused
def latin_letters(c) -> Column:
    """Spell Cyrillic and Greek letters in small Latin letters; other text is left alone.

    Greek accents are dropped; letters of either script without a Latin spelling stay.
    """
    src = _col(c)
    out = F.translate(src, "".join(PLAIN_LETTERS), "".join(PLAIN_LETTERS.values()))
    paired = out
    for pair, letter in COMPOSED_CYRILLIC.items():
        paired = F.replace(paired, F.lit(pair), F.lit(letter))
    out = F.when(out.rlike(r"\p{IsCyrillic}[\x{0300}-\x{036F}]"), paired).otherwise(out)
    out = F.translate(out, CYRILLIC[0] + GREEK[0], CYRILLIC[1] + GREEK[1])
    for letter, spelling in (CYRILLIC_EXPANSIONS | GREEK_EXPANSIONS).items():
        out = F.replace(out, F.lit(letter), F.lit(spelling))
    return F.when(src.rlike(_OTHER_SCRIPTS), out).otherwise(src)


@_reused
def canonicalize(c) -> Column:
    """Matching key of an artist or title.

    Null becomes ''; diacritics are folded, '(feat. ...)' and '- Remix'
    style tails removed, the text lower-cased and every run of characters
    other than letters and digits reduced to one space.
    """
    out = ascii_fold(F.coalesce(_col(c), F.lit("")))
    out = F.regexp_replace(out, DASHES, "-")
    out = F.regexp_replace(out, FEAT, "")
    out = F.regexp_replace(out, VERSION_TAIL, "")
    out = F.lower(out)
    out = F.trim(F.regexp_replace(out, NON_ALNUM, " "))
    # Most artists and titles are plain words, which need none of this.
    return F.when(_col(c).rlike(PLAIN_WORDS), F.lower(_col(c))).otherwise(out)


@_reused
def safe_path_component(c, fallback) -> Column:
    """A value made safe as one file or folder name.

    Strips white space, folds diacritics, deletes characters that file
    systems reject and strips again; '', '.' and '..' (and null) give the
    fallback, which may be a literal or a Column.
    """
    fb = fallback if isinstance(fallback, Column) else F.lit(fallback)
    out = strip(F.regexp_replace(ascii_fold(strip(_col(c))), ILLEGAL_PATH_CHARS, ""))
    return F.when(out.isNull() | out.isin("", ".", ".."), fb).otherwise(out)


@_reused
def primary_artist(c) -> Column:
    """Text before the first ';', stripped; '' when null. Commas do not split."""
    return F.coalesce(strip(F.substring_index(_col(c), ";", 1)), F.lit(""))


def file_name(c) -> Column:
    """Last segment of a '/' separated path."""
    return F.substring_index(_col(c), "/", -1)


@_reused
def file_stem(c) -> Column:
    """File name without its last suffix; the name itself when it has none."""
    name = file_name(c)
    stem = F.regexp_extract(name, r"(?s)^(.+)\.[^./]+\z", 1)
    return F.when(stem == "", name).otherwise(stem)


@_reused
def file_suffix(c) -> Column:
    """Lower-case text after the last '.' of the name, '' for none.

    A dot in first position does not start a suffix ('.DS_Store').
    """
    return F.lower(F.regexp_extract(file_name(c), r"(?s)^.+\.([^.]*)\z", 1))


def parent_name(c, root_name: str = "Music") -> Column:
    """Name of the folder holding the file; root_name at the top level."""
    parts = F.split(_col(c), "/")
    return F.when(F.size(parts) > 1, F.get(parts, F.size(parts) - 2)).otherwise(F.lit(root_name))


def parent_path(c) -> Column:
    """Path up to the last '/', '' for files at the top level."""
    p = _col(c)
    return F.regexp_extract(p, r"(?s)^(.*)/[^/]*\z", 1)


@_reused
def playlist_name(file_col) -> Column:
    """Display name of a playlist export: stem, '_' as spaces, stripped."""
    return strip(F.translate(file_stem(file_col), "_", " "))


def is_liked(file_col) -> Column:
    return F.coalesce(_col(file_col) == F.lit("Liked_Songs.csv"), F.lit(False))


def is_top_songs(file_col) -> Column:
    return F.coalesce(_col(file_col).rlike(r"\AYour_Top_Songs_[0-9]{4}\.csv\z"), F.lit(False))


def duration_ms(seconds) -> Column:
    """Seconds to whole milliseconds, half to even; null for null or 0."""
    s = _col(seconds)
    return F.when(s.isNull() | (s == 0), F.lit(None).cast("bigint")).otherwise(
        F.rint(s * 1000).cast("bigint"))


def duration_seconds(ms) -> Column:
    """Milliseconds to whole seconds, half to even."""
    return F.rint(_col(ms) / 1000).cast("bigint")


def device_path(c, folder: str = "Music") -> Column:
    """Path of a library file as seen from the device's playlist folder."""
    p = F.regexp_replace(F.translate(_col(c), "\\", "/"), r"^/+", "")
    p = F.regexp_replace(p, "(?i)^" + folder + "/", "")
    return F.concat(F.lit("../" + folder + "/"), p)


@_reused
def tag_value(tags, name: str) -> Column:
    """First value of the first tag called exactly `name`, else null."""
    hit = F.get(F.filter(_col(tags), lambda t: t["name"] == F.lit(name)), 0)
    return F.get(hit["values"], 0)


def nonempty(c) -> Column:
    """Null for '' so that a fallback can take over."""
    return F.nullif(_col(c), F.lit(""))
