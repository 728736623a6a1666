"""Column expressions for parsing URLs. All components are empty if the URL is null or has no ``://``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from appvitals.llm.columns import ascii_lower, text_or_empty

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url_col: str) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased."""
    return ascii_lower(F.regexp_extract(text_or_empty(url_col), _URL_PATTERN, 1))


def url_path(url_col: str) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return F.regexp_extract(text_or_empty(url_col), _URL_PATTERN, 2)


def url_tokens(url_col: str) -> Column:
    """Extract the distinct lowercase words and numbers of the host, path and query, prefixed as in ``host:casino``."""

    def tokenize_component(component: str, group_index: int) -> Column:
        text = F.lower(
            F.regexp_extract(text_or_empty(url_col), _URL_PATTERN, group_index)
        )
        words = F.regexp_extract_all(text, F.lit(r"\p{L}+|\p{N}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_component("host", 1),
            tokenize_component("path", 2),
            tokenize_component("query", 3),
        )
    )
