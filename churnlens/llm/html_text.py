"""Main text of web pages by tree scoring.

Paragraphs earn points for length and commas and pass them to the elements
around them, less for elements whose text is mostly links.  The element with
the most points holds the article.  If it lies in an article or main element,
all of that is the text; if not, neighbours that score well belong to it.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.text import column, map_batches, read_table

#: Elements whose content is never text of the page, with comments, declarations and instructions.
UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|textarea|select|button|title)\b"
                    r"[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>", re.S | re.I)
TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>""")
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = set("area base br col embed hr img input link meta source track wbr param".split())
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
             "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary "
             "table tbody td tfoot th thead tr ul".split())
CLOSE_THEMSELVES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements, and words in class, id or role, that mark what surrounds an article.
ASIDE_TAGS = set("nav footer aside form menu dialog fieldset".split())
ASIDE_WORDS = set("ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments "
                  "complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar "
                  "navigation newsletter notice notices pager pagination popup promo promoted promotion recommended "
                  "related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe "
                  "toolbar widget".split())
#: Of these, the ones whose entries are often articles of their own; the others may also wrap the page's article.
LIST_TAGS = set("nav footer aside menu dialog".split())
LIST_WORDS = set("ad ads advert advertisement adverts advertising comment comments disqus promo promoted promotion "
                 "recommended related replies reply respond sponsor sponsored".split())
#: Words that may stand beside these in the name of a part; inside an article only such whole names count.
PART_WORDS = set("area articles bar block body bottom box button buttons container content footer form group header inner "
                 "item items left link links list main menu outer panel post posts right section slot stories thread "
                 "title top unit wrap wrapper".split())
#: Names of what an element has or lacks, such as has-sidebar, don't say what it is.
PROPERTY = re.compile(r"\b(?:has|with|no|without)[-_]+[a-z]+")
#: Elements that belong to the text beside them whatever their score.
TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table".split())
SCORED = {"p", "pre", "td", "blockquote", "li", "dd", "div", "section", "article", "main", "body"}


@dataclass(eq=False)
class Node:
    """An element with the part of the page's blocks, first to last, that lies in it."""

    tag: str
    parent: Node | None
    aside: int  # 2 in a list or bar beside the article, 1 in what may also wrap it
    first: int
    in_article: bool = False
    last: int = 0
    score: float = 0.0
    chars: int = 0
    linked: int = 0
    children: list[Node] = field(default_factory=list)


def _is_aside(tag: str, attributes: str, in_article: bool) -> int:
    """Whether an element is beside the text, as ``Node.aside`` says.

    Around the article one word of a class or id is enough (site-footer).  In it the
    whole name must be that of a part: share-buttons, but not share-price."""
    if tag in ASIDE_TAGS or tag == "header" and not in_article:
        return 1 + (tag in LIST_TAGS)
    if tag in {"html", "body", "article", "main"} or not attributes:
        return 0
    names = re.sub(r"([a-z])([A-Z])", r"\1-\2", " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(attributes))).lower()
    names = PROPERTY.sub(" ", names).split()
    if in_article:
        names = [x for x in names if set(re.findall("[a-z]+", x)) <= ASIDE_WORDS | PART_WORDS]
    words = re.findall("[a-z]+", " ".join(names))
    return 0 if ASIDE_WORDS.isdisjoint(words) else 1 if LIST_WORDS.isdisjoint(words) else 2


def parse(page: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The page's tree of block elements, and its text blocks in page order with the element that each lies in."""
    root = Node("html", None, 0, 0)
    stack, blocks, parts, link = [root], [], [], 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(x for x, _ in parts)).split())
        if text:
            share = sum(len(x) for x, linked in parts if linked) / sum(len(x) for x, _ in parts)
            stack[-1].chars += len(text)
            stack[-1].linked += round(share * len(text))
            blocks.append((stack[-1], text))
        parts.clear()

    def close(to: int) -> None:
        end_block()
        for node in stack[to:]:
            node.last = len(blocks)
        del stack[to:]

    page, at = UNSEEN.sub(" ", page), 0
    for found in TAG.finditer(page):
        if found.start() > at:
            parts.append((page[at : found.start()], link > 0))
        at = found.end()
        ends, tag, attributes = found[1], found[2].lower(), found[3]
        if tag == "a":
            link = 0 if ends else 1
        elif tag == "br":
            parts.append((" ", link > 0))
        elif tag not in BLOCKS:
            continue
        elif ends:
            if to := next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0):
                close(to)
        elif tag in {"html", "body"} and len(stack) > 1 or tag == "hr":
            end_block()
        else:
            end_block()
            link = 0
            if stack[-1].tag == "p" or stack[-1].tag in CLOSE_THEMSELVES.get(tag, ()):
                close(len(stack) - 1)
            around = 0 if tag in {"article", "main"} and stack[-1].aside == 1 else stack[-1].aside
            within = stack[-1].in_article
            node = Node(tag, stack[-1], max(around, _is_aside(tag, attributes, within)), len(blocks), within or tag == "article")
            stack[-1].children.append(node)
            stack.append(node)
    rest = page[at:]
    parts.append((rest[: rest.rfind("<")] if re.search(r"<[/a-zA-Z][^>]*\Z", rest) else rest, link > 0))
    close(0)
    return root, blocks


def main_text(page: str | None) -> str:
    """The article's blocks in page order, one a line; empty if the page has none."""
    if not page:
        return ""
    root, blocks = parse(page)
    nodes, order = [root], 0
    while order < len(nodes):
        nodes += nodes[order].children
        order += 1
    for node, text in blocks:
        if node.aside or len(text) < 25 and node.tag != "p":
            continue
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        holder, share = (node.parent if node.tag in {"p", "pre", "td", "blockquote", "li", "dd"} and node.parent else node), 1.0
        while holder and share > 0.2:
            holder.score += points * share
            holder, share = holder.parent, share / 2
    for node in reversed(nodes):
        if node.parent:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
    for node in nodes:
        node.score *= 1 - node.linked / max(node.chars, 1)
        if node.tag in {"article", "main"} and not node.aside:
            node.score = node.score * 1.5 + 1
    candidates = [x for x in nodes if x.tag in SCORED and not x.aside and x.chars] or [root]
    best = max(candidates, key=lambda x: (x.score, -x.first))
    whole = best
    while whole and whole.tag not in {"article", "main"}:
        whole = whole.parent
    kept = [whole or best]
    if not whole and best.parent:
        least = max(2.0, 0.2 * best.score)
        kept = [x for x in best.parent.children if x is best or not x.aside and (
            x.score >= least or x.tag in TEXT_TAGS and x.chars and x.linked < 0.25 * x.chars)]
    return "\n".join(text for x in kept for node, text in blocks[x.first : x.last] if not node.aside)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of each page; returns page_id, url, text and n_chars (its code points), one row per input row.

    Null or empty html gives an empty text.  References are decoded, white
    space in a block becomes one space, and nothing of the article is cut.
    """
    def rows(batch):
        texts = [main_text(x) for x in column(batch, "html").to_pylist()]
        return {"page_id": column(batch, "page_id"), "url": column(batch, "url"), "text": texts, "n_chars": map_len(texts)}

    def map_len(texts):
        return [len(x) for x in texts]

    return map_batches(pages.select(F.col("page_id").cast("long"), "url", "html"), rows,
                       "page_id long, url string, text string, n_chars long", 500)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract(read_table(spark, data_dir, "pages"))
