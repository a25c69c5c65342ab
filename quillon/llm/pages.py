"""The main text of web pages, by two passes of rules over their blocks.

The first pass decides each block that is long enough by its text: a share of stop words as in
sentences makes it main text, much link text or few stop words make it a menu, a list or a notice. In
the second, the blocks that were too short to tell take the label of the nearest decided ones.

What a page says about its parts is further evidence. Menus, footers, forms, comments and adverts do
not take part if their tags or names say so, and an article with running text leaves out what stands
around it. But names can mislead: a page may have a section called "search", or an article about
adverts. So a part that holds more running text than all unnamed ones counts as text whatever its name.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from quillon.llm.arrow import with_columns

#: Tags that end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Tags whose content is not markup; without an end tag they reach to the end of the page.
RAW_TAGS = frozenset("script style noscript template title textarea iframe".split())
#: Tags whose content is no text for readers; without an end tag they are passed over.
NO_TEXT_TAGS = frozenset("object svg math audio video canvas select button".split())
#: Tags that never hold main text. A form may hold the whole page, article included.
SIDE_TAGS = frozenset("nav aside footer menu dialog".split())
FORM_TAGS = frozenset(("form", "fieldset"))
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN_TAGS = frozenset(("article", "main"))
#: Words in a tag's class, id or role that mark parts beside the main text.
SIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies copyright discussion disqus footer gdpr login masthead menu modal nav navbar navigation"
    " newsletter notice notification pager pagination popup privacy promo promoted promotion recommended related replies reply"
    " respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
#: Those of parts that read like main text, so that inside an article only the name tells them.
TELLING_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising comment comments disqus newsletter promo promoted promotion replies reply"
    " respond sidebar sponsor sponsored subscribe".split()
)
#: Those that also name the layout around an article.
LAYOUT_WORDS = frozenset(("sidebar",))
ADVERT_WORDS = frozenset("ad ads adv advert adverts advertisement advertising sponsored".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a about after all an and are as at be been but by can for from had has have he her his i if in into is it its more not of on"
    " one or our she so that the their there they this to was we were which who will with would you"
    " aber als am an auch auf aus bei bin bis da das dass dem den der des die durch ein eine einem einen einer er es für hat ich"
    " ihr im in ist mit nach nicht noch nur oder sein sich sie sind über um und von vor war was wenn wie wird wir zu zum zur"
    " au aux avec ce ces cette dans de des du elle en est et eu il ils je la le les leur lui mais ne nous on ou où par pas plus"
    " pour qu que qui sa se ses son sont sur un une vous y"
    " al como con de del el ella en era es esta este fue ha hay la las le lo los más me muy no nos o para pero por que se sin"
    " sobre su sus también un una y ya".split()
)

#: Characters from which a block can tell, its largest share of link text, and its smallest of stop words.
SHORT, MOST_LINKED, LEAST_STOP_WORDS = 70, 0.4, 0.15

_MARKUP = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][a-zA-Z0-9:-]*))")
_QUOTE_OR_END = re.compile(r"""[>"']""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Names of a state, a topic or a page builder's box, which do not say what a part is.
_NO_PART = re.compile(
    r"(?<![\w-])(?:(?:no|not|has|have|with|without|hide|show|tag|category|topic)[-_][\w-]+"
    r"|[\w-]+[-_](?:open|opened|closed|enabled|disabled|on|off)(?![\w-])|elementor-widget(?:-wrap|-container)?(?!\w))",
    re.I,
)
_ID = re.compile(r"""(?<![\w-])id\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SAME_TAGS = {tag: re.compile(rf"<(/?){tag}(?![\w:-])[^>]*>", re.I) for tag in NO_TEXT_TAGS}
_RAW_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in RAW_TAGS}


@dataclass
class Block:
    main: bool  # stands in an article or main element
    side: bool  # stands in a part that is surely beside the main text
    heading: bool
    part: int = 0  # the outermost part around it with a name of parts beside the main text, from 1
    telling: bool = False  # one of the names around it is among the telling ones
    text: str = ""
    linked: int = 0
    pieces: list[tuple[str, bool]] = field(default_factory=list)


def _names(tag: str, attributes: str) -> set[str]:
    """The words in a tag's class, id and role that mark parts beside the main text."""
    if not attributes or tag in ("html", "body", "main"):
        return set()
    if tag in HEADINGS:  # their ids are link targets, made from the title
        attributes = _ID.sub("", attributes)
    names = " ".join(m.strip("\"'") for m in _NAMES.findall(attributes))
    words = {w.lower() for w in _WORD.findall(_NO_PART.sub(" ", names))} & SIDE_WORDS if names else set()
    return words & TELLING_WORDS if tag in HEADINGS else words


def _tag_end(page: str, at: int, lost: set[int]) -> int:
    """Where the tag ends whose attributes begin at ``at``, or -1. Quotes may hold ``>``; if one is never
    closed, the tag ends at the first. ``lost`` keeps the quotes from which no end is reached, so that
    none is followed twice."""
    start, followed = at, []
    while mark := _QUOTE_OR_END.search(page, at):
        if mark[0] == ">":
            return mark.end()
        if mark.start() in lost:
            break
        followed.append(mark.start())
        at = page.find(mark[0], mark.end()) + 1
        if not at:
            break
    lost.update(followed)
    return page.find(">", start) + 1 or -1


def _inline_end(page: str, name: str, at: int) -> int:
    """Where an element within a line ends, others of its kind inside it included. If there are too few end
    tags it ends at the first, and at ``at`` if there is none."""
    depth, first = 1, at
    for tag in re.compile(rf"<(/?){re.escape(name)}(?![\w:-])[^>]*>", re.I).finditer(page, at):
        depth += -1 if tag[1] else 1
        first = tag.end() if tag[1] and first == at else first
        if not depth:
            return tag.end()
    return first


def blocks(page: str) -> list[Block]:
    """The blocks of a page that have text, in order, with references decoded and white space
    turned into single spaces. Unclosed and misplaced tags are taken as browsers take them."""
    found: list[Block] = []
    stack: list[tuple[str, bool, bool, int, bool, bool]] = [("", False, False, 0, False, False)]  # tag, main, side, part, telling, form
    opened: Counter[str] = Counter()
    endless: set[str] = set()
    lost: set[int] = set()
    heading, links, at, parts = False, 0, 0, 0
    block = Block(False, False, False)

    def ended() -> Block:
        if block.pieces:
            block.text = " ".join(html.unescape("".join(t for t, _ in block.pieces)).split())
            block.linked = sum(len(" ".join(html.unescape(t).split())) for t, link in block.pieces if link)
            if block.text:
                found.append(block)
        _, main, side, part, telling, form = stack[-1]
        return Block(main, side or form, heading, part, telling)

    def closed(depth: int) -> None:
        opened.subtract(entry[0] for entry in stack[depth:])
        del stack[depth:]

    for tag in iter(lambda: _MARKUP.search(page, at), None):
        if tag.start() > at:
            block.pieces.append((page[at : tag.start()], links > 0))
        if tag[1]:
            end = page.find("-->", tag.end())
            at = end + 3 if end >= 0 else len(page)  # without an end, a comment reaches to that of the page
            continue
        at = _tag_end(page, tag.end(), lost)
        if at < 0:  # no tag ends from here on
            at = tag.start()
            break
        name, closing = (tag[3] or "").lower(), tag[2]
        attributes = page[tag.end() : at - 1]
        if not name:
            continue
        if name in RAW_TAGS and not closing:
            if not attributes.endswith("/"):
                end = _RAW_ENDS[name].search(page, at)
                at = end.end() if end else len(page)
        elif name in NO_TEXT_TAGS and not closing:
            if not attributes.endswith("/") and name not in endless:
                other = _SAME_TAGS[name].search(page, at)
                if other and other[1]:
                    at = other.end()
                elif not other:
                    endless.add(name)
        elif name == "br":
            block.pieces.append((" ", False))
        elif name == "a":
            links = 0 if closing else 1
        elif name in BLOCK_TAGS:
            heading, links = (name in HEADINGS and not closing), 0
            if closing:
                if opened[name] > 0:
                    closed(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name))
            elif name not in VOID_TAGS:
                if stack[-1][0] == "p" or stack[-1][0] in HEADINGS or name == stack[-1][0] in ("li", "td", "th", "tr", "dd", "dt"):
                    closed(len(stack) - 1)
                _, main, side, part, telling, form = stack[-1]
                names, hidden = _names(name, attributes), bool(_HIDDEN.search(attributes)) and name not in ("html", "body")
                tells = bool(names & (TELLING_WORDS if main else TELLING_WORDS - LAYOUT_WORDS))
                if name in MAIN_TAGS and not (main or hidden or side or telling or tells):
                    main, part, form = True, 0, False
                else:
                    side = side or hidden or name in SIDE_TAGS or (name == "header" and not main)
                    form, telling = form or name in FORM_TAGS, telling or tells
                    if names and not part:
                        parts += 1
                        part = parts
                stack.append((name, main, side, part, telling, form))
                opened[name] += 1
            block = ended()
        elif not closing and name not in VOID_TAGS and attributes and name not in endless and (_HIDDEN.search(attributes) or _names(name, attributes) & ADVERT_WORDS):
            # A hidden word or an advert within a line. Other names there mark words of the text.
            end = _inline_end(page, name, at)
            if end == at:
                endless.add(name)
            at = end
    if at < len(page):
        block.pieces.append((page[at:], links > 0))
    ended()
    return found


def _decided(block: Block) -> bool | None:
    """True for main text, False for the rest, None where the block is too short to tell. In an article,
    lists of links, tables and code stand among the text, so they are left to their neighbours, too."""
    if block.linked > MOST_LINKED * len(block.text):
        return None if block.main else False
    if len(block.text) < SHORT or block.heading:
        return None
    words = block.text.lower().split()
    if sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) >= LEAST_STOP_WORDS * len(words):
        return True
    return None if block.main else False


def _candidates(found: list[Block], labels: list[bool | None]) -> list[int]:
    """The blocks that may be main text by their place. A part beside the main text by its name stays
    if it holds more running text than all parts without such a name."""
    free = [k for k, b in enumerate(found) if not b.side and not b.telling]
    running: Counter[int] = Counter()
    for k in free:
        running[found[k].part] += len(found[k].text) if labels[k] else 0
    free = [k for k in free if not found[k].part or running[found[k].part] > running[0]]
    free = free or [k for k, b in enumerate(found) if not b.side]
    main = [k for k in free if found[k].main]
    return main if any(labels[k] for k in main) or not any(labels[k] for k in free) and main else free


def _inherited(block: Block, before: tuple[int, bool] | None, after: tuple[int, bool] | None) -> bool:
    """The label of an undecided block, from the distance and label of the nearest decided ones."""
    if before is None or after is None:
        return (before or after or (0, True))[1]
    if block.heading:  # a heading belongs to what follows
        return after[1]
    return before[1] or after[1] if before[0] == after[0] else min(before, after)[1]


def main_text(page: str | None) -> str:
    """The main text, one line for each block; empty for null, empty and textless pages."""
    found = blocks(page or "")
    labels = [_decided(b) for b in found]
    places = _candidates(found, labels)
    before: list[tuple[int, bool] | None] = []
    last = None
    for i, k in enumerate(places):
        before.append(last and (i - last[0], last[1]))
        last = (i, labels[k]) if labels[k] is not None else last
    kept, following = [], None
    for i in range(len(places) - 1, -1, -1):
        block, label = found[places[i]], labels[places[i]]
        if label is None:
            label = _inherited(block, before[i], following and (following[0] - i, following[1]))
        else:
            following = (i, label)
        if label:
            kept.append(block.text)
    return "\n".join(reversed(kept))


def extract(pages: DataFrame, page: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of the whole page, and ``n_chars``, its code points.
    Columns of these names are replaced."""
    def extracted(part: pa.RecordBatch) -> list:
        texts = [main_text(p) for p in part.column(page).to_pylist()]
        return [texts, [len(t) for t in texts]]

    return with_columns(pages, page, "text string, n_chars long", extracted)
