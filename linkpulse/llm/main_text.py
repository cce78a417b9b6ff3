"""Main text of web pages from text-to-tag ratios.

The standard library's parser reports tags and text as a stream of events,
which are cut into lines at block elements. Each line's ratio of text to tags,
smoothed with a Gaussian over its neighbours, shows where the content lies.
Article and main elements name the content themselves, and ratios tell which of
the boxes (div and section elements) inside do not belong to it; on pages
without them the ratios choose among all boxes of the page.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from linkpulse.llm.common import map_columns

# Elements that start a new line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold an article's text.
CHROME = frozenset(
    "applet aside canvas datalist dialog fieldset footer form head iframe map menu nav noscript object script select "
    "style svg template textarea title".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that part a page into boxes.
BOXES = frozenset("center div section".split())
# Elements whose paragraphs and inline elements are apart from those around them.
SCOPES = CHROME | {"article", "main", "body", "caption", "td", "th"}
# Elements that the next one of their kind ends, up to the element that holds them.
ITEMS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table")}
# Words in class, id or role that mark a part around the article.
CHROME_WORDS = frozenset(
    "ad ads adbox adslot advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "commentlist complementary contentinfo cookie cookies consent disclaimer disqus footer gdpr masthead menu modal "
    "navbar navigation nav newsletter notice notices pager pagination popup promo promoted promotion related replies "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split()
)
# Words that only tell the form of a part, as in comment-list.
FORM_WORDS = frozenset(
    "area bar block body bottom box buttons container content group holder inline inner items left links list outer "
    "page panel right row section site top wrap wrapper".split()
)
# Names that tell how a part is laid out, such as with-sidebar.
SETTINGS = ("with-", "has-", "no-", "without-")
SPACE = re.compile(r"\s+")
WORD = re.compile(r"[a-z]+")


def named_around(names: list[str]) -> tuple[bool, bool]:
    """Whether a name says that a part stands around the article, and whether one hints at it.

    A name says so if it has no other words than those for such parts and their
    form; "related-work" only hints at it.
    """
    says = hints = False
    for name in names:
        words = set(WORD.findall(name))
        if words & CHROME_WORDS and not name.startswith(SETTINGS):
            hints = True
            says = says or words <= CHROME_WORDS | FORM_WORDS
    return says, hints


class LineReader(HTMLParser):
    """Collects (text, linked characters, tags, region, box, heading) per line.

    ``region`` is the number of the enclosing article or main element and 0
    outside of any. Text in the parts around the article is left out. ``box`` is
    the number of the innermost box, 0 outside of any; ``around`` has the box
    around each box, and ``doubtful`` the boxes whose names hint at such a part.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int, int, bool]] = []
        self.open: list[tuple[str, int, int]] = []  # element, region (below 0: no text) and box inside it
        self.total = Counter()  # open elements by name
        self.counts = [Counter()]  # the same, apart for each open element of SCOPES
        self.around = [0]
        self.doubtful: set[int] = set()
        self.parts: list[str] = []
        self.place = (0, 0, False)
        self.linked = self.tags = self.regions = 0
        self.spoken = False

    def region(self) -> int:
        return self.open[-1][1] if self.open else 0

    def box(self) -> int:
        return self.open[-1][2] if self.open else 0

    def end_line(self) -> None:
        """Keep the line so far, unless buttons and labels are all it holds."""
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text and self.spoken:
            self.lines.append((text, self.linked, self.tags, *self.place))
            self.tags = 0
        self.parts, self.linked, self.spoken = [], 0, False

    def push(self, tag: str, region: int, box: int) -> None:
        self.total[tag] += 1
        self.counts[-1][tag] += 1
        self.open.append((tag, region, box))
        if tag in SCOPES:
            self.counts.append(Counter())

    def close_from(self, tag: str, stops=()) -> None:
        """End the innermost open ``tag`` and all inside it, unless an element of ``stops`` is met first."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in stops:
                return
            if self.open[i][0] == tag:
                break
        while len(self.open) > i:
            last = self.open.pop()[0]
            if last in SCOPES:
                self.counts.pop()
            self.counts[-1][last] -= 1
            self.total[last] -= 1

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS and self.region() >= 0:
            self.end_line()
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in ("article", "main"):  # a menu or page header left open ends here
            for left in ("nav", "header", "head"):
                while self.total[left]:
                    self.close_from(left)
        elif tag == "body":
            while self.total["head"]:
                self.close_from("head")
        elif tag in BLOCKS and self.counts[-1]["p"]:
            self.close_from("p")
        if tag in ITEMS and self.counts[-1][tag]:
            self.close_from(tag, ITEMS[tag])
        region, box = self.region(), self.box()
        says = hints = False
        if tag in BLOCKS and tag not in HEADINGS and tag not in ("html", "body", "main"):
            says, hints = named_around([n for k, v in attrs if k in ("class", "id", "role") and v for n in v.lower().split()])
        if region >= 0:
            if tag in CHROME or says:
                region = -1
            elif tag == "header":  # inside an article it holds the title
                region = -1 if region == 0 else -1 - region
            elif tag in ("article", "main") and region == 0:
                self.regions += 1
                region = self.regions
        elif region < -1 and tag in HEADINGS:
            region = -1 - region
        if tag in BOXES or (hints and tag != "article"):
            self.around.append(box)
            if hints or box in self.doubtful:
                self.doubtful.add(len(self.around) - 1)
            box = len(self.around) - 1
        self.push(tag, region, box)

    def handle_endtag(self, tag):
        if tag in BLOCKS and self.region() >= 0:
            self.end_line()
        self.tags += 1
        if (self.total if tag in BLOCKS or tag in CHROME else self.counts[-1])[tag]:
            self.close_from(tag)

    def handle_data(self, data):
        if self.region() >= 0 and data:
            if not data.isspace():
                if not self.spoken:
                    self.place = (self.region(), self.box(), self.open[-1][0] in HEADINGS if self.open else False)
                self.spoken = self.spoken or not (self.total["button"] or self.total["label"])
            self.parts.append(data)
            self.linked += len(data) * (self.total["a"] > 0)


def smooth(values: list[float], sigma: float = 1.0) -> list[float]:
    """Gaussian smoothing over neighbouring lines, weights cut off at three sigmas."""
    reach = math.ceil(3 * sigma)
    kernel = [math.exp(-(d * d) / (2 * sigma * sigma)) for d in range(-reach, reach + 1)]
    out = []
    for i in range(len(values)):
        near = [(kernel[d + reach], values[i + d]) for d in range(-reach, reach + 1) if 0 <= i + d < len(values)]
        out.append(sum(k * v for k, v in near) / sum(k for k, _ in near))
    return out


def text_ratios(lines: list[tuple], sigma: float) -> list[float]:
    """Smoothed ratio of unlinked text to tags of each line."""
    return smooth([(len(text) - linked) / max(1, tags) for text, linked, tags, *_ in lines], sigma)


def without_menus(lines: list[tuple], members: list[int], ratios: list[float], least: float) -> list[int]:
    """``members`` without the link-only lines below ``least`` at either end."""
    menu = [lines[i][1] >= len(lines[i][0]) and ratios[i] < least for i in members]
    while members and menu[0]:
        members, menu = members[1:], menu[1:]
    while members and menu[-1]:
        members, menu = members[:-1], menu[:-1]
    return members


def ratios_in_boxes(lines: list[tuple], sigma: float) -> tuple[dict[int, list[int]], list[float]]:
    """Positions of the lines of each box, and ratios smoothed box by box, so that a notice gains nothing from the article beside it."""
    boxes: dict[int, list[int]] = {}
    for i, line in enumerate(lines):
        boxes.setdefault(line[4], []).append(i)
    ratios = [0.0] * len(lines)
    for members in boxes.values():
        for i, ratio in zip(members, text_ratios([lines[i] for i in members], sigma), strict=True):
            ratios[i] = ratio
    return boxes, ratios


def typical_ratio(lines: list[tuple], ratios: list[float]) -> float:
    """Half of the text, each line weighted by the root of its length, has at least this ratio."""
    weights = [math.sqrt(len(text) - min(linked, len(text))) for text, linked, *_ in lines]
    typical, above, half = 0.0, 0.0, sum(weights) / 2
    for i in sorted(range(len(lines)), key=lambda i: -ratios[i]):
        typical, above = ratios[i], above + weights[i]
        if above >= half:
            break
    return typical


def content_of_article(lines: list[tuple], doubtful: set[int], sigma: float, share: float) -> list[tuple]:
    """The lines of an article without boxes of links only, and without doubtful boxes below ``share`` of the typical ratio."""
    boxes, ratios = ratios_in_boxes(lines, sigma)
    least = share * typical_ratio(lines, ratios)
    gone = {
        box for box, members in boxes.items()
        if (box in doubtful and max(ratios[i] for i in members) < least) or all(lines[i][1] >= len(lines[i][0]) for i in members)
    }
    return [x for x in lines if x[4] not in gone] or lines


def content_of_boxes(lines: list[tuple], around: list[int], sigma: float, share: float) -> list[int]:
    """Positions of the content lines on a page that does not name its article.

    Boxes that reach ``share`` of the typical ratio are content. What stands
    between their lines stays, such as captions and tables, and so do headings
    right before them.
    """
    boxes, ratios = ratios_in_boxes(lines, sigma)
    least = share * typical_ratio(lines, ratios)
    spans: dict[int, list[int]] = {}
    for box, members in boxes.items():
        alone = len(members) == 1  # a paragraph of the box around it
        members = without_menus(lines, members, ratios, least)
        if members and max(ratios[i] for i in members) >= least:
            spans.setdefault(around[box] if alone else box, []).extend(members)
    kept: set[int] = set()
    for members in spans.values():
        first = min(members)
        while first and lines[first - 1][5]:
            first -= 1
        kept.update(range(first, max(members) + 1))
    return sorted(kept)


def main_text(html: str | None, sigma: float = 1.0, threshold: float = 0.5, share: float = 0.5) -> str:
    """Text of the content, blocks joined by an empty line.

    Of several article and main elements, those are kept whose highest smoothed
    ratio reaches ``threshold`` standard deviations. Inside them, boxes of links
    only are left out, and so are boxes whose names hint at a part around the
    article and whose ratio stays below ``share`` of the typical one. On pages
    without such elements, the boxes are kept whose ratio reaches that share;
    link-only lines at either end of a box are left out.
    """
    if not html:
        return ""
    reader = LineReader()
    reader.feed(html)
    reader.close()
    reader.end_line()
    if not reader.regions:
        lines = reader.lines
        return "\n\n".join(lines[i][0] for i in content_of_boxes(lines, reader.around, sigma, share)) if lines else ""
    lines = [x for x in reader.lines if x[3] > 0]
    if not lines:
        return ""
    ratios = text_ratios(lines, sigma)
    mean = sum(ratios) / len(ratios)
    least = threshold * math.sqrt(sum((r - mean) ** 2 for r in ratios) / len(ratios))
    highest: dict[int, float] = {}
    for line, ratio in zip(lines, ratios, strict=True):
        highest[line[3]] = max(ratio, highest.get(line[3], 0.0))
    return "\n\n".join(x[0] for x in content_of_article([x for x in lines if highest[x[3]] >= least], reader.doubtful, sigma, share))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: ``id_col``, ``url_col``, ``text``.

    Null or empty html, and pages with nothing but menus and the like, have an
    empty text. Repeated rows are extracted one by one.
    """

    def extract(batches):
        for ids, urls, pages_html in batches:
            yield [ids, urls, [main_text(h) for h in pages_html]]

    types = {f.name: f.dataType.simpleString() for f in pages.schema}
    return map_columns(
        pages.select(id_col, url_col, html_col), extract, f"`{id_col}` {types[id_col]}, `{url_col}` {types[url_col]}, text string"
    )
