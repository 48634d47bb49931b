"""Extract the main text of web pages by learning the template of each host.

Pages of one host come from the same template. Every page's tree is aligned with that of the host's
reference page by simple tree matching, which finds the largest common top-down part of two trees.
A block of text that stands in the same node on most pages belongs to the template and is dropped,
also between paragraphs that differ; what varies is content. Menus, adverts, footers and the like
also vary, so elements that say what they are by their tag, class, id or role are dropped as well, and where a page marks its article, only that
counts. Such an element around the article itself, like a form around the whole page, drops nothing
in it; but of several articles those in the fewest such elements count, not teasers or comments.

Every page takes part in learning: tasks sum up, per host and block, how many pages agree with the
reference, so a host with very many pages costs no more in one place than any other. A page without
a host, or the only one of its host, is judged by its own elements alone. A null or empty page has
an empty text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.batches import map_columns
from tally.llm.components import stored
from tally.llm.dom import Block, Node, Page, read_page
from tally.session import ship_package
from tally.sources.tables import read_table

NOISE_TAGS = frozenset("head nav footer aside form button dialog menu".split())
NOISE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promotion related replies search share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget complementary contentinfo".split()
)
#: Words that may stand beside noise words in the name of noise within an article. There, a name
#: with any other word, such as ``related-work``, is that of a section.
NEUTRAL_WORDS = frozenset(
    "area article articles bar block body box button buttons container content group icons inner item "
    "items link links list panel post posts section stories wrap wrapper".split()
)
#: Noise outside an article; inside one they hold its title.
PAGE_HEAD_WORDS = frozenset(("header", "masthead", "topbar"))
#: Words after which a noise word tells of something that an element has or lacks, not what it is.
MODIFIERS = frozenset("has have with no without".split())
ARTICLE_TAGS = frozenset(("article", "main"))
ARTICLE_WORDS = frozenset(("articlebody", "main"))
HEADINGS = frozenset("header hgroup h1 h2 h3 h4 h5 h6".split())
#: Depth to which trees are aligned. Text further down is compared as part of the node there.
MAX_DEPTH = 100
#: Siblings that are compared with each other at a time.
SIBLINGS = 100
#: Share of a host's pages on which a template's block of text stands.
CONSTANT = 0.8
#: Share of a node's text inside links from which it is a menu.
LINKED = 0.8


@lru_cache(maxsize=4096)
def _aligned(nodes: tuple[Node, ...]) -> list[int]:
    """For each node, itself or its lowest ancestor down to which trees are aligned."""
    depth, found = [0], [0]
    for i, node in enumerate(nodes[1:], 1):
        depth.append(depth[node.parent] + 1)
        found.append(i if depth[i] <= MAX_DEPTH else found[node.parent])
    return found


def _paired_ends(left: list, right: list) -> int:
    """How many items both lists begin with alike."""
    pairs = zip(left, right, strict=False)
    return next((i for i, (a, b) in enumerate(pairs) if a != b), min(len(left), len(right)))


@lru_cache(maxsize=4096)
def align(left: tuple[Node, ...], right: tuple[Node, ...]) -> dict[int, int]:
    """Nodes of ``right`` and their partners in ``left`` in a largest top-down matching.

    Partners have the same name, their parents are partners, and their order among siblings is kept.
    Siblings that both sides begin or end with are partners. Of the others, up to ``SIBLINGS`` are
    compared with each other at a time, so long rows of siblings take no more than their length.
    """

    def children(nodes: tuple[Node, ...]) -> list[list[int]]:
        made: list[list[int]] = [[] for _ in nodes]
        for i, found in enumerate(_aligned(nodes)):
            if i and i == found:
                made[nodes[i].parent].append(i)
        return made

    below_left, below_right = children(left), children(right)

    def match(a: int, b: int) -> tuple[int, list]:
        rows, columns = below_left[a], below_right[b]
        names = [left[i][:2] for i in rows], [right[j][:2] for j in columns]
        first = _paired_ends(*names)
        last = _paired_ends(names[0][first:][::-1], names[1][first:][::-1])
        ends = [*zip(rows[:first], columns[:first]), *zip(rows[len(rows) - last:], columns[len(columns) - last:])]
        found = [match(i, j) for i, j in ends]
        rows, columns = rows[first:len(rows) - last], columns[first:len(columns) - last]
        parts = -(-max(len(rows), len(columns)) // SIBLINGS)
        for part in range(parts):
            found.append(match_some(*(some[part * len(some) // parts:(part + 1) * len(some) // parts]
                                      for some in (rows, columns))))
        return sum(size for size, _ in found) + 1, [*(pairs for _, pairs in found), (a, b)]

    def match_some(rows: list[int], columns: list[int]) -> tuple[int, list]:
        best: list[tuple[int, list]] = [(0, [])] * (len(columns) + 1)
        for i in rows:
            above, best = best, [(0, [])]
            for k, j in enumerate(columns):
                choice = max(above[k + 1], best[k], key=lambda x: x[0])
                if left[i][:2] == right[j][:2]:
                    size, pairs = match(i, j)
                    if above[k][0] + size > choice[0]:
                        choice = above[k][0] + size, [above[k][1], pairs]
                best.append(choice)
        return best[-1]

    partners: dict[int, int] = {}
    waiting: list = [match(0, 0)[1]]
    while waiting:
        item = waiting.pop()
        if isinstance(item, tuple):
            partners[item[1]] = item[0]
        else:
            waiting.extend(item)
    return partners


def placed_texts(page: Page) -> list[tuple[int, str]]:
    """Every block's text with the aligned node that it stands in."""
    aligned = _aligned(page.nodes)
    return [(aligned[block.node], block.text) for block in page.blocks]


@lru_cache(maxsize=1024)
def _reference(html: str) -> tuple[tuple[Node, ...], list[tuple[int, str]]]:
    page = read_page(html)
    return page.nodes, placed_texts(page)


def unchanged(page: Page, reference: str) -> list[int]:
    """Numbers of the reference page's blocks whose text stands in the same node of ``page``."""
    nodes, texts = _reference(reference)
    partners = align(nodes, page.nodes)
    there = {(partners.get(node), text) for node, text in placed_texts(page)}
    return [i for i, placed in enumerate(texts) if placed in there]


def template_blocks(reference: str, pages: int, same: dict[int, int]) -> list[int]:
    """Numbers of the reference page's blocks that belong to the template, given on how many of the
    host's ``pages`` each is unchanged (the reference itself included).

    If even the node with most text is mostly unchanged, the pages are copies and show no template.
    """
    texts = _reference(reference)[1]
    constant = [i for i in range(len(texts)) if pages > 2 and same.get(i, 0) >= CONSTANT * pages]
    size: Counter[int] = Counter()
    for node, text in texts:
        size[node] += len(text)
    varying = {texts[i][0] for i in set(range(len(texts))).difference(constant)}
    return constant if size and size.most_common(1)[0][0] in varying else []


def _told(name: str) -> set[str]:
    """The words of a class, id or role that tell what an element is."""
    words = name.split("-")
    return {word for before, word in zip(("", *words), words, strict=False) if before not in MODIFIERS}


def _is_noise(names: tuple[str, ...], in_article: bool) -> bool:
    """Whether one of an element's names tells of noise, within an article by all of its words."""
    return any(
        _told(name) & NOISE_WORDS
        and not (in_article and set(name.split("-")) - NOISE_WORDS - NEUTRAL_WORDS)
        for name in names
    )


@lru_cache(maxsize=4096)
def _roles(nodes: tuple[Node, ...]) -> tuple[list[int], list[bool]]:
    """For each node: how many noise elements its article lies in, -1 outside articles, and whether
    it is noise. In an article, only elements inside that article make it so.
    """
    wraps = [node.tag in ARTICLE_TAGS or node.tag == "h1" for node in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        wraps[nodes[i].parent] |= wraps[i]
    article, depth = [-1], [0]
    for node, is_wrapper in zip(nodes[1:], wraps[1:], strict=True):
        words = set().union(*map(_told, node.names))
        is_noise = _is_noise(node.names, article[node.parent] >= 0)
        if node.tag != "form" or not is_wrapper:
            is_noise |= node.tag in NOISE_TAGS
        if article[node.parent] < 0 and (
            node.tag == "header" or not words.isdisjoint(PAGE_HEAD_WORDS)
        ):
            is_noise = True
        depth.append(depth[node.parent] + (is_noise and node.tag not in ("html", "body")))
        starts = node.tag in ARTICLE_TAGS or not words.isdisjoint(ARTICLE_WORDS)
        article.append(depth[-1] if starts else article[node.parent])
    return article, [d > max(a, 0) for a, d in zip(article, depth, strict=True)]


def _without_menus(blocks: list[Block]) -> list[Block]:
    size: Counter[int] = Counter()
    linked: Counter[int] = Counter()
    for block in blocks:
        size[block.node] += len(block.text)
        linked[block.node] += block.linked
    return [b for b in blocks if linked[b.node] < LINKED * size[b.node]]


def _length(blocks: list[Block]) -> int:
    return sum(len(b.text) for b in blocks)


def main_text(html: str | None, reference: str | None = None, template: tuple = ()) -> str:
    """The article's blocks in page order, one per line."""
    page = read_page(html)
    article, noise = _roles(page.nodes)
    blocks = page.blocks
    if reference and template:
        nodes, texts = _reference(reference)
        partners = align(nodes, page.nodes)
        constant = {texts[i] for i in template}
        blocks = [block for block, (node, text) in zip(blocks, placed_texts(page), strict=True)
                  if (partners.get(node), text) not in constant]
    blocks = [b for b in blocks if not noise[b.node]]
    chosen = [b for b in blocks if article[b.node] >= 0]
    if chosen:
        bodies = [b for b in chosen if page.nodes[b.node].tag not in HEADINGS] or chosen
        fewest = min(article[b.node] for b in bodies)
        chosen = [b for b in chosen if article[b.node] <= fewest]
    if not chosen or fewest > 0:
        # an article inside noise may be a teaser beside a longer text that isn't marked
        others = _without_menus([b for b in blocks if article[b.node] < 0])
        if _length(others) > _length(chosen):
            chosen = others
    return "\n".join(b.text for b in chosen)


def learn_templates(pages: DataFrame) -> DataFrame:
    """(host, reference, template) of all hosts in ``pages`` (page_id, host, html).

    References and templates are stored: their size is then known, so Spark broadcasts small ones
    and splits the pages of a large host in the joins with larger ones.
    """
    ship_package(pages.sparkSession)
    filled = pages.filter("host <> '' and html <> ''")
    references = stored(
        filled.groupBy("host").agg(
            F.min_by("html", "page_id").alias("reference"), F.count("*").alias("pages")
        ).filter("pages > 2"),
        "references",
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[tuple[str, int]] = Counter()
            for host, html, reference in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found.update((host, block) for block in unchanged(read_page(html), reference))
            hosts, blocks = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(blocks, pa.int32()),
                 pa.array(found.values(), pa.int64())],
                names=["host", "block", "same"],
            )

    same = (
        filled.join(references, "host")
        .select("host", "html", "reference")
        .mapInArrow(count, "host string, block int, same bigint")
        .groupBy("host", "block")
        .agg(F.sum("same").alias("same"))
        .groupBy("host")
        .agg(F.collect_list(F.struct("block", "same")).alias("same"))
    )

    def choose(hosts: list, references: list, pages: list, same: list) -> dict:
        counts = [{s["block"]: s["same"] for s in own or ()} for own in same]
        chosen = map(template_blocks, references, pages, counts)
        return {"host": hosts, "reference": references, "template": list(chosen)}

    templates = map_columns(
        references.join(same, "host", "left").select("host", "reference", "pages", "same"),
        choose,
        "host string, reference string, template array<int>",
    )
    return stored(templates.filter(F.size("template") > 0), "templates")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of rows with the columns page_id, url and html."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]+://([^/?#]+)", 1))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    wrapped = hosted.join(learn_templates(hosted), "host", "left")

    def work(page_ids: list, urls: list, htmls: list, references: list, templates: list) -> dict:
        texts = [
            main_text(html, reference, tuple(template or ()))
            for html, reference, template in zip(htmls, references, templates, strict=True)
        ]
        return {"page_id": page_ids, "url": urls, "text": texts, "n_chars": list(map(len, texts))}

    return map_columns(
        wrapped.select("page_id", "url", "html", "reference", "template"),
        work,
        "page_id bigint, url string, text string, n_chars bigint",
    )


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
