"""Parse HTML pages, including malformed ones, into leaf text blocks and encode each block as a feature vector."""

import re
import zlib
from collections import Counter
from collections.abc import Sequence
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.arrays import parent_indices, positions_within_rows
from candlemill.llm.words import hash_words, split_words

# HTML elements that delimit text blocks. All others are treated as inline.
BLOCK_TAGS = """
    address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul
""".split()

# Keywords in tag names and class, id and role attributes that commonly indicate an element's purpose.
ROLE_WORDS = {
    "article": "article articlebody blogpost content entry main post prose story".split(),
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tags toolbar".split(),
    "header": "banner header logo masthead topbar".split(),
    "footer": "colophon contentinfo copyright foot footer legal".split(),
    "sidebar": "aside complementary popular rail recommended related share side sidebar social teaser widget".split(),
    "notice": "alert consent cookie cookies dialog disclaimer gdpr hidden modal notice overlay popup".split(),
    "advert": "ad ads adsbygoogle advert advertisement promo sponsor sponsored".split(),
    "form": "button form label login newsletter search signup subscribe".split(),
    "comments": "comment commentlist comments discussion replies reply respond responses".split(),
}

# Open elements that each start tag implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

_MARKUP = re.compile(
    r"""<(?:(script|style|title|textarea|select|noscript|template|iframe|svg)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
        |!--.*?(?:-->|\Z)
        |[!?][^>]*>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAME_ATTRIBUTES = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN = re.compile(r"\shidden\b|display\s*:\s*none", re.IGNORECASE)

_TAG_BITS = {tag: 1 << bit for bit, tag in enumerate(BLOCK_TAGS)}
_ROLE_BITS = {role: 1 << bit for bit, role in enumerate(ROLE_WORDS, len(BLOCK_TAGS))}
_WORD_BITS = {
    word: _ROLE_BITS[role] for role, words in ROLE_WORDS.items() for word in words
}
_ROLE_MASK = sum(_ROLE_BITS.values())
_NAME_BUCKETS = 16
_NUM_PATH_BITS = len(BLOCK_TAGS) + len(ROLE_WORDS) + _NAME_BUCKETS
_WORD_BUCKETS = 32

NUM_BLOCK_FEATURES = 2 * _NUM_PATH_BITS + _WORD_BUCKETS + 10


class Element(NamedTuple):
    """An open block element. ``path`` is a bitmask of its own and its ancestors' tags, roles and hashed names."""

    tag: str
    path: int
    nearest_roles: int
    number: int
    parent: int
    grandparent: int


class Block(NamedTuple):
    """A text block, its enclosing element, and the number of elements closed and opened since the previous block."""

    text: str
    link_share: float
    element: Element
    closed: int
    opened: int

    @property
    def in_article(self) -> bool:
        """Whether the block is inside an ``<article>`` and its path has no roles other than article or header."""
        other_roles = _ROLE_MASK & ~_ROLE_BITS["article"] & ~_ROLE_BITS["header"]
        return (
            bool(self.element.path & _TAG_BITS["article"])
            and not self.element.path & other_roles
        )


class BlockParser:
    """Splits HTML pages into text blocks in linear time, caching the feature bitmask of each start tag."""

    def __init__(self) -> None:
        self._described: dict[tuple[str, str], int] = {}

    def read(self, html: str) -> list[Block]:
        """Return the non-empty blocks in document order, with HTML entities decoded and whitespace collapsed."""
        stack = [Element("", 0, 0, 0, 0, 0)]
        open_tags = Counter()
        leading_text, *tokens = _MARKUP.split(html.removeprefix("\ufeff"))
        blocks = []
        fragments = [leading_text]
        link_chars = 0
        link_depth = element_id = last_depth = min_depth = 0
        for slash, name, attributes, text in zip(
            *(tokens[i::5] for i in range(1, 5)), strict=True
        ):
            tag = name and name.lower()
            if tag in _TAG_BITS:
                if block := _build_block(
                    fragments, link_chars, stack, last_depth, min_depth
                ):
                    blocks.append(block)
                    last_depth = min_depth = len(stack)
                fragments, link_chars = [], 0
                _close_element(stack, open_tags, tag, bool(slash))
                min_depth = min(min_depth, len(stack))
                link_depth *= link_depth <= len(stack)
                if not slash and tag != "hr":
                    parent = stack[-1]
                    bits = self._describe(tag, attributes)
                    element_id = element_id + 1
                    roles = bits & _ROLE_MASK or parent.nearest_roles
                    stack.append(
                        Element(
                            tag,
                            parent.path | bits,
                            roles,
                            element_id,
                            parent.number,
                            parent.parent,
                        )
                    )
                    open_tags[tag] += 1
            elif tag == "a":
                link_depth = 0 if slash else len(stack)
            elif tag == "br":
                fragments.append(" ")
            if text:
                fragments.append(text)
                link_chars += len(text) if link_depth else 0
        return blocks + list(
            filter(
                None,
                [_build_block(fragments, link_chars, stack, last_depth, min_depth)],
            )
        )

    def _describe(self, tag: str, attributes: str) -> int:
        if (bits := self._described.get((tag, attributes))) is None:
            names = (
                ""
                if tag == "body"
                else _MODIFIER_CLASS.sub(
                    "", " ".join(_NAME_ATTRIBUTES.findall(attributes))
                )
            )
            names += " hidden" if _HIDDEN.search(attributes) else ""
            bits = _TAG_BITS[tag] | _WORD_BITS.get(tag, 0)
            for word in map(str.lower, re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)):
                bits |= _WORD_BITS.get(word) or 1 << (
                    _NUM_PATH_BITS - 1 - zlib.crc32(word.encode()) % _NAME_BUCKETS
                )
            self._described[tag, attributes] = bits
        return bits


def _build_block(
    fragments: list[str],
    link_chars: int,
    stack: list[Element],
    last_depth: int,
    min_depth: int,
) -> Block | None:
    if not fragments or not (
        text := " ".join("".join(map(unescape, fragments)).split())
    ):
        return None
    return Block(
        text,
        link_chars / sum(map(len, fragments)),
        stack[-1],
        last_depth - min_depth,
        len(stack) - min_depth,
    )


def _close_element(
    stack: list[Element], open_tags: Counter, tag: str, is_end_tag: bool
) -> None:
    """Pop the elements a tag closes explicitly or implicitly, including nested ones. Ignore unmatched end tags."""
    if is_end_tag:
        remaining = max(0, open_tags[tag] - 1)
        while open_tags[tag] > remaining:
            open_tags[stack.pop().tag] -= 1
    else:
        while stack[-1].tag == "p" or stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            open_tags[stack.pop().tag] -= 1


def encode_blocks(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return one feature row per block: tag path, own tag, nearest role, hashed word frequencies, size and position."""
    blocks = [block for page in pages for block in page]
    if not blocks:
        return np.zeros((0, NUM_BLOCK_FEATURES), np.float32)
    texts, link_densities, elements, num_closed, num_opened = zip(*blocks, strict=True)
    tags, paths, roles, *ancestor_ids = zip(*elements, strict=True)
    packed = b"".join(
        (path | (_TAG_BITS.get(tag, 0) | role) << _NUM_PATH_BITS).to_bytes(
            _NUM_PATH_BITS // 4 + 1, "little"
        )
        for tag, path, role in zip(tags, paths, roles, strict=True)
    )
    bits = np.unpackbits(
        np.frombuffer(packed, np.uint8).reshape(len(blocks), -1),
        1,
        2 * _NUM_PATH_BITS,
        "little",
    )

    texts = pa.array(texts)
    words, offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    flat_indices = parent_indices(word_counts) * _WORD_BUCKETS + (
        hash_words(words) % _WORD_BUCKETS
    ).astype(np.int64)
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_BUCKETS
    ).reshape(len(blocks), -1)

    block_counts = np.array([len(page) for page in pages])
    page_ids = parent_indices(block_counts)
    sizes = pc.binary_length(texts).to_numpy()
    non_link_bytes = sizes * (1 - np.array(link_densities))
    text_fractions = (
        non_link_bytes / np.maximum(1, np.bincount(page_ids, non_link_bytes))[page_ids]
    )
    ancestor_groups = [
        np.unique(page_ids << 32 | np.array(ids), return_inverse=True)[1]
        for ids in ancestor_ids
    ]
    numeric_features = [
        np.log1p(np.minimum(sizes, 2000)) / 4,
        link_densities,
        pc.match_substring_regex(
            pc.utf8_slice_codeunits(texts, -1), "[.!?。]"
        ).to_numpy(zero_copy_only=False),
        positions_within_rows(block_counts) / block_counts[page_ids],
        np.minimum(num_closed, 4) / 2,
        np.minimum(num_opened, 4) / 2,
        np.log(np.minimum(np.bincount(ancestor_groups[1]), 20))[ancestor_groups[1]] / 2,
        *(
            np.bincount(group_ids, text_fractions)[group_ids]
            for group_ids in ancestor_groups
        ),
    ]
    return np.hstack(
        [
            bits,
            bucket_counts / np.maximum(1, word_counts)[:, None],
            np.transpose(numeric_features),
        ],
        dtype=np.float32,
    )
