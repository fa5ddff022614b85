"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by length, link density and stop-word density.
The second gives undecided blocks the label of their nearest decided neighbours. The method
follows Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011).

Semantic markup is used when available. Blocks marked as menus, adverts, comments or similar are
labelled bad regardless of their text, as are sections under a reader-comments heading. If an
article is marked, only its blocks are classified and its boundaries count as good neighbours.
Otherwise, the page boundaries count as bad neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate, groupby, pairwise, starmap

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tallyward.llm.batches import with_text_columns
from tallyward.llm.html_blocks import Block, Element, Page, Role, parse_page

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i if in is it its not of on or "
    "she that the their there they this to was we were which will with would you "
    "aber als am auch auf aus bei das dass dem den der des die ein eine einer er es für hat im ist "
    "mit nach nicht oder sich sie sind und von war wie wird zu "
    "au aux avec ce dans de des du elle en est et il la le les mais ne ou par pas plus pour que "
    "qui se son sont sur un une "
    "al como con del el las lo los más no para pero por su sus una y".split()
)
# Comment section headings in the same languages, with numbers and punctuation removed.
COMMENT_HEADINGS = frozenset(
    "comment, comments, leave a comment, leave a reply, reader comments, readers comments, "
    "replies, kommentar, kommentare, leserkommentare, commentaire, commentaires, comentario, "
    "comentarios".split(", ")
)

_WORD_PATTERN = re.compile(r"\w+")
# Sibling blocks are separated by at most one end tag and one start tag.
_MAX_SIBLING_DISTANCE = 2


@dataclass(frozen=True)
class BlockRules:
    """Thresholds and word lists for block classification.

    Lengths are in characters. Link density is a fraction of characters, and stop-word density is
    a fraction of words.
    """

    short_below: int = 70
    long_from: int = 200
    max_link_density: float = 0.5
    some_stop_words: float = 0.08
    many_stop_words: float = 0.16
    stop_words: frozenset[str] = STOP_WORDS
    comment_headings: frozenset[str] = COMMENT_HEADINGS


class Label(Enum):
    """Block labels. GOOD and BAD are final; LIKELY looks like prose but is too short to be sure."""

    GOOD = auto()
    BAD = auto()
    LIKELY = auto()
    AMBIGUOUS = auto()


def extract_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), *, html: str = "html"
) -> DataFrame:
    """Add ``text``, all good blocks of the page with one per line, and its length ``n_chars``.

    Character references are decoded and whitespace within a block is collapsed. Null pages and
    pages with no good blocks yield an empty string. Malformed HTML is parsed on a best-effort
    basis. Rows are processed independently, without a shuffle.
    """
    extracted_df = with_text_columns(
        pages,
        html,
        "text string",
        lambda batch: [[extract_page_text(page, rules) for page in batch.to_pylist()]],
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single page."""
    page = parse_page(html)
    boilerplate = list(
        _flag_comment_sections(page.blocks, _flag_boilerplate(page), rules)
    )
    if article := _find_article(page, boilerplate):
        blocks = [
            page.blocks[i]
            for i in range(article.start, article.stop)
            if not boilerplate[i]
        ]
        labels = [classify_block(block, rules, in_article=True) for block in blocks]
    else:
        blocks = page.blocks
        labels = _classify_unmarked(blocks, boilerplate, rules)
    good_mask = propagate_labels(
        blocks, labels, edge=Label.GOOD if article else Label.BAD
    )
    return "\n".join(block.text for block, is_good in zip(blocks, good_mask) if is_good)


def classify_block(
    block: Block, rules: BlockRules, in_article: bool = False, among_prose: bool = False
) -> Label:
    """Classify a block by length, link density and stop-word density (first pass).

    Tables, code and lists lack stop words, so a low stop-word density does not make a block bad
    when it is in an article or among prose.
    """
    if block.link_density > rules.max_link_density and block.heading_level != 1:
        return Label.BAD
    if "©" in block.text and len(block.text) < rules.long_from and not in_article:
        return Label.BAD
    if len(block.text) < rules.short_below or block.heading_level:
        return Label.AMBIGUOUS
    words = _WORD_PATTERN.findall(block.text.lower())
    density = sum(map(rules.stop_words.__contains__, words)) / max(len(words), 1)
    if density >= rules.many_stop_words and len(block.text) >= rules.long_from:
        return Label.GOOD
    if density >= rules.some_stop_words:
        return Label.LIKELY
    return Label.AMBIGUOUS if in_article or among_prose else Label.BAD


def propagate_labels(
    blocks: Sequence[Block], labels: Sequence[Label], edge: Label
) -> list[bool]:
    """Resolve undecided labels from their neighbours and return a good-block mask (second pass).

    A LIKELY block becomes GOOD if it has a GOOD neighbour, or if it is the longest LIKELY block
    on a page with no GOOD blocks. An AMBIGUOUS block between a GOOD and a BAD neighbour takes the
    label of the one that is closer in the markup.
    """
    labels = list(labels)
    likely_indices = [i for i, label in enumerate(labels) if label is Label.LIKELY]
    if likely_indices and Label.GOOD not in labels:
        labels[max(likely_indices, key=lambda i: len(blocks[i].text))] = Label.GOOD
    for run, prev_label, next_label in _find_undecided_runs(labels, edge):
        for i in run:
            if labels[i] is Label.LIKELY:
                labels[i] = (
                    Label.GOOD if Label.GOOD in (prev_label, next_label) else Label.BAD
                )
    for run, prev_label, next_label in _find_undecided_runs(labels, edge):
        boundary = _find_run_boundary(
            blocks, run, prev_label is Label.GOOD, edge is Label.GOOD
        )
        for i in run:
            labels[i] = prev_label if i < boundary else next_label
    return [label is Label.GOOD for label in labels]


def _classify_unmarked(
    blocks: Sequence[Block], boilerplate: Sequence[bool], rules: BlockRules
) -> list[Label]:
    """Run the first pass on a page with no marked article, one run of sibling blocks at a time.

    A block is among prose if its run contains the title or is mostly prose. LIKELY blocks above
    the title are downgraded to AMBIGUOUS, as they may be adverts or notices.
    """
    titles = (
        i
        for i, block in enumerate(blocks)
        if block.heading_level == 1 and not boilerplate[i]
    )
    title_index = next(titles, -1)

    def classify(i: int, among_prose: bool = False) -> Label:
        label = (
            Label.BAD
            if boilerplate[i]
            else classify_block(blocks[i], rules, among_prose=among_prose)
        )
        return Label.AMBIGUOUS if label is Label.LIKELY and i < title_index else label

    labels = list(map(classify, range(len(blocks))))
    starts = [
        i
        for i, block in enumerate(blocks)
        if not i or block.distance > _MAX_SIBLING_DISTANCE
    ]
    for run in starmap(range, pairwise([*starts, len(blocks)])):
        prose_len = sum(
            len(blocks[i].text) for i in run if labels[i] in (Label.GOOD, Label.LIKELY)
        )
        if title_index in run or 2 * prose_len > sum(len(blocks[i].text) for i in run):
            for i in run:
                if labels[i] is Label.BAD:
                    labels[i] = classify(i, among_prose=True)
    return labels


def _find_undecided_runs(
    labels: Sequence[Label], edge: Label
) -> list[tuple[range, Label, Label]]:
    """Return each run of undecided blocks with the labels before and after it."""
    padded_labels = [edge, *labels, edge]
    runs = []
    start = 0
    for is_decided, group in groupby(
        labels, lambda label: label in (Label.GOOD, Label.BAD)
    ):
        stop = start + len(list(group))
        if not is_decided:
            runs.append(
                (range(start, stop), padded_labels[start], padded_labels[stop + 1])
            )
        start = stop
    return runs


def _find_run_boundary(
    blocks: Sequence[Block], run: range, prev_is_good: bool, in_article: bool
) -> int:
    """Return the index from which blocks in a run take the label that follows the run.

    Blocks are connected if they are siblings or in the same marked article. Those connected to
    the good neighbour take its label and the rest take the bad neighbour's, except that a heading
    always takes the label of the next block.
    """
    indices = (
        [] if in_article else range(max(run.start, 1), min(run.stop + 1, len(blocks)))
    )
    gaps = [i for i in indices if blocks[i].distance > _MAX_SIBLING_DISTANCE]
    boundary = (
        min(gaps, default=run.stop) if prev_is_good else max(gaps, default=run.start)
    )
    while boundary > run.start and blocks[boundary - 1].heading_level:
        boundary -= 1
    return boundary


def _flag_boilerplate(page: Page) -> list[bool]:
    """Flag blocks marked up as boilerplate. Headings in an article's own header are kept."""
    prose_len = _make_element_sum(map(_non_link_length, page.blocks))
    n_titles = _make_element_sum(block.heading_level == 1 for block in page.blocks)
    half_page_len = sum(map(_non_link_length, page.blocks)) / 2

    def is_wrapper(element: Element) -> bool:
        """Detect whole-page wrappers, such as a form or an element with class ``sidebar-left``."""
        has_most_text = (
            prose_len(element) > half_page_len and element.stop - element.start > 1
        )
        return element.holds_main or (
            has_most_text and (n_titles(element) > 0 or element.tag == "form")
        )

    def get_depths(*roles: Role, include_wrappers: bool = False) -> Iterable[int]:
        deltas = [0] * (len(page.blocks) + 1)
        for element in page.marked:
            if element.role in roles and (include_wrappers or not is_wrapper(element)):
                deltas[element.start] += 1
                deltas[element.stop] -= 1
        return accumulate(deltas)

    article_depths = get_depths(
        Role.ARTICLE, Role.MAIN, Role.CONTENT, include_wrappers=True
    )
    depths = zip(
        page.blocks, get_depths(Role.FURNITURE), get_depths(Role.HEADER), article_depths
    )
    return [
        bool(
            boilerplate_depth
            or (header_depth and not (article_depth and block.heading_level))
        )
        for block, boilerplate_depth, header_depth, article_depth in depths
    ]


def _flag_comment_sections(
    blocks: Sequence[Block], boilerplate: Sequence[bool], rules: BlockRules
) -> Iterator[bool]:
    """Yield whether each block is boilerplate or in a comment section that follows prose."""
    seen_prose, section_level = False, 0
    for block, is_boilerplate in zip(blocks, boilerplate):
        if 0 < block.heading_level <= section_level:
            section_level = 0
        if not (is_boilerplate or section_level):
            if not block.heading_level:
                seen_prose = seen_prose or _non_link_length(block) >= rules.short_below
            elif seen_prose and block.heading_level > 1:
                words = filter(str.isalpha, _WORD_PATTERN.findall(block.text.lower()))
                if " ".join(words) in rules.comment_headings:
                    section_level = block.heading_level
        yield is_boilerplate or section_level > 0


def _find_article(page: Page, boilerplate: Sequence[bool]) -> Element | None:
    """Return the article element, if any. A class name match needs more evidence than a tag."""
    block_flags = [
        (block, not excluded) for block, excluded in zip(page.blocks, boilerplate)
    ]
    prose_len = _make_element_sum(
        _non_link_length(block) * keep for block, keep in block_flags
    )
    n_titles = _make_element_sum(
        block.heading_level == 1 and keep for block, keep in block_flags
    )
    root = Element("html", Role.PLAIN, 0, len(block_flags))

    def is_candidate(element: Element) -> bool:
        if element.role is Role.CONTENT:
            return 2 * prose_len(element) > prose_len(root) and n_titles(
                element
            ) == n_titles(root)
        return 3 * prose_len(element) > prose_len(root) or n_titles(element) > 0

    for role in (Role.ARTICLE, Role.MAIN, Role.CONTENT):
        if candidates := [
            elem for elem in page.marked if elem.role is role and is_candidate(elem)
        ]:
            return max(
                candidates,
                key=lambda element: (n_titles(element) > 0, prose_len(element)),
            )
    return None


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_density)


def _make_element_sum(values: Iterable[float]) -> Callable[[Element], float]:
    """Return a function that sums the per-block ``values`` within an element."""
    prefix_sums = list(accumulate(values, initial=0))
    return lambda element: prefix_sums[element.stop] - prefix_sums[element.start]
