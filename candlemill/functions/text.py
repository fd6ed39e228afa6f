"""SQL expressions for handling whitespace, letter case and file paths."""

SCHEME_AND_HOST = "^[^:/]+:(//[^/]*)?"

_SPACE = r"\p{IsWhite_Space}"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. The built-in ``trim`` strips only plain spaces."""
    return rf"regexp_replace({text}, r'^{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z', '')"


def normalize_whitespace(text: str) -> str:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return f"trim(regexp_replace({text}, r'{_SPACE}+', ' '))"


def remove_whitespace(text: str) -> str:
    """Remove all whitespace."""
    return f"regexp_replace({text}, r'{_SPACE}+', '')"


def title_case(text: str) -> str:
    """Capitalize every run of letters; ``initcap`` would miss those that follow a digit or punctuation."""
    words = rf"split({text}, r'(?<=\P{{L}})(?=\p{{L}})')"
    return f"array_join(transform({words}, word -> concat(upper(left(word, 1)), lower(substring(word, 2)))), '')"


def file_name(path: str) -> str:
    """Return the last component of a path."""
    return f"substring_index({path}, '/', -1)"


def uri_to_path(uri: str) -> str:
    """Extract the decoded path from a file URI reported by Spark. Plus signs are not decoded as spaces."""
    return f"url_decode(replace(regexp_replace({uri}, '{SCHEME_AND_HOST}', ''), '+', '%2B'))"


def file_stem(path: str) -> str:
    """Return the file name without its last extension."""
    return rf"regexp_replace({file_name(path)}, r'\.[^.]*\z', '')"


def bytes_to_megabytes(size_in_bytes: str) -> str:
    """Convert bytes to megabytes (1 MB = 1,048,576 bytes)."""
    return f"({size_in_bytes}) / 1048576D"
