"""Main text of web pages by a tree-structured graphical model."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.llm.text import Worker, map_texts, text_slices

BLOCKS = frozenset(
    "html head body title article main section div aside nav header footer form fieldset table thead tbody tfoot tr td "
    "th caption ul ol li dl dt dd p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption address details summary hr "
    "option button label select textarea dialog menu".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SILENT = frozenset("script style template noscript iframe object svg math head".split())

# What can stand in a head; anything else ends it.
IN_HEAD = frozenset("html head title base link meta script style template noscript".split())

# If their end tag is missing, the next block element or the end of their parent ends these.
MAY_LACK_END = frozenset("noscript object svg math".split())

# An opening tag ends the open element of these names.
ENDS = {name: {"p"} for name in BLOCKS - {"option", "button", "label"}}
ENDS |= {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "tr": {"p", "td", "th", "tr"}}
ENDS |= {"td": {"p", "td", "th"}, "th": {"p", "td", "th"}, "option": {"option"}}
HOLDS = frozenset("div section article main aside nav header footer form table ul ol dl blockquote body td th".split())

# Names that mark an element as something beside the article. They label training
# pages, and count as seen before training.
BESIDE_TAGS = frozenset("nav header footer aside form button select textarea option dialog menu title head".split())
BESIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header login menu nav navbar navigation newsletter notice popup promo promoted related replies share "
    "sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
ARTICLE_TAGS = frozenset(("article", "main"))

# Class names such as no-sidebar, has-header-image or comments-open tell what else a
# page has or does, not what the element itself is.
ABOUT_OTHERS = re.compile(r"(?:no|not|has|with|without)[-_].*|.*[-_](?:open|closed|enabled|disabled)")

# These hold the article; what their names say is about the whole page.
WHOLE_TAGS = frozenset(("html", "body", "main", "article"))
SEEN_BEFORE = 200

# Bounds for log odds: that a label differs from the parent's without a sign for
# it, and what the look of a text can say. Pages with other markup than those
# learned from stay open to what most of their elements say.
STEADY, LOOKS = 4.0, 2.5
WORDS = re.compile("[a-z]+")


class Page(HTMLParser):
    """Block elements of a page as a tree, and its text blocks in order.

    ``unclosed`` has the silent elements found to lack their end tag, by their
    number among all silent elements; pass it to read the page with them ended.
    """

    def __init__(self, html: str, unclosed: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names = ["page"], [-1], [()]
        self.open = [0]
        self.silent: list[tuple[str, int]] = []
        self.inside: list[str] = []
        self.n_silent = 0
        self.known, self.unclosed = unclosed, set()
        self.links = 0
        self.linked: Counter = Counter()
        self.blocks: list[tuple[int, list[str]]] = []
        self.fresh = True
        self.feed(html)
        self.close()
        self.note_unclosed()

    def note_unclosed(self) -> None:
        self.unclosed.update(number for name, number in self.silent if name in MAY_LACK_END)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS and tag != "title":
            while self.silent and self.silent[-1][1] in self.known:
                self.silent.pop()
        if self.silent and self.silent[-1][0] == "head" and tag not in IN_HEAD:
            self.silent.pop()
        if tag in SILENT or tag == "title" and self.silent:
            self.silent.append((tag, self.n_silent if tag in SILENT else -1))
            self.n_silent += tag in SILENT
        elif tag == "body":
            self.note_unclosed()
            self.silent.clear()
        if not self.silent:
            self.inside.clear()
        elif tag in BLOCKS - VOID - SILENT:
            self.inside.append(tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.links += 1
        if tag not in BLOCKS or self.silent:
            return
        for place in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[place]]
            if name in ENDS.get(tag, ()):
                del self.open[place:]
            elif name in HOLDS:
                break
        self.fresh = True
        if tag in VOID:
            return
        said = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower().split()
        if tag in WHOLE_TAGS and not (tag == "article" and any(self.tags[i] == "article" for i in self.open)):
            # Only an article inside another one may be a reader's comment.
            said = []
        self.tags.append(tag)
        self.names.append(tuple(dict.fromkeys(WORDS.findall(" ".join(name for name in said if not ABOUT_OTHERS.fullmatch(name))))))
        self.parents.append(self.open[-1])
        self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        names = [name for name, _ in self.silent]
        if tag in names:
            del self.silent[len(names) - 1 - names[::-1].index(tag) :]
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in self.inside:
            del self.inside[len(self.inside) - 1 - self.inside[::-1].index(tag) :]
        elif names and MAY_LACK_END.issuperset(names) and tag in (self.tags[i] for i in self.open):
            self.note_unclosed()
            self.silent.clear()
        if not self.silent:
            self.inside.clear()
        if tag in BLOCKS and not self.silent:
            self.fresh = True
            for place in range(len(self.open) - 1, 0, -1):
                if self.tags[self.open[place]] == tag:
                    del self.open[place:]
                    break

    def handle_data(self, data: str) -> None:
        if self.silent and self.silent[-1][0] == "head" and data.strip():
            self.silent.pop()
        if self.silent:
            return
        if self.fresh:
            self.blocks.append((self.open[-1], []))
            self.fresh = False
        self.blocks[-1][1].append(data)
        if self.links:
            self.linked[self.open[-1]] += len(data)

    def texts(self) -> list[tuple[int, str]]:
        joined = ((node, " ".join("".join(parts).split())) for node, parts in self.blocks)
        return [(node, text) for node, text in joined if text]

    def signs(self, texts: list[tuple[int, str]]) -> list[str | None]:
        """How each element's own text looks: its length and whether it is mostly links."""
        sizes: Counter = Counter()
        for node, text in texts:
            sizes[node] += len(text)
        return [
            f"{min(3, len(str(sizes[n])))}{'a' if 2 * self.linked[n] > sizes[n] else ''}" if sizes[n] else None
            for n in range(len(self.tags))
        ]

    def marked(self) -> list[int] | None:
        """1 for elements of the article, told by the page's own markup; None if it marks no article."""
        if ARTICLE_TAGS.isdisjoint(self.tags):
            return None
        labels = [0]
        for tag, names, parent in zip(self.tags[1:], self.names[1:], self.parents[1:]):
            beside = tag in BESIDE_TAGS or not BESIDE_NAMES.isdisjoint(names)
            labels.append(int(not beside and (labels[parent] or tag in ARTICLE_TAGS)))
        return labels


def read_page(html: str) -> Page:
    """The page, read again if silent elements turn out to lack their end tag."""
    page = Page(html)
    return Page(html, frozenset(page.unclosed)) if page.unclosed else page


def traits(tag: str, names: tuple[str, ...]) -> list[str]:
    return ["<" + tag, *names]


class ContentModel:
    """Potentials that tie an element's label to its parent's, and to how its text looks."""

    def __init__(self, counts: dict[str, int]):
        """``counts`` has how often each ``parent label, label, trait`` and ``label, sign`` occurred."""
        seen = defaultdict(int, counts)
        for parent in "01":
            for trait in [*("<" + tag for tag in BESIDE_TAGS), *BESIDE_NAMES]:
                seen[f"{parent}0 {trait}"] += SEEN_BEFORE
            for tag in ARTICLE_TAGS:
                seen[f"{parent}1 <{tag}"] += SEEN_BEFORE
            seen[f"{parent}{parent}"] += SEEN_BEFORE
        self.base = {p: within(math.log((seen[f"{p}1"] + 1) / (seen[f"{p}0"] + 1)), STEADY) for p in "01"}
        self.ties = {p: self.odds(seen, p, " ", self.base[p]) for p in "01"}
        total = within(math.log((seen["text1"] + 1) / (seen["text0"] + 1)), LOOKS)
        self.signs = {sign: within(total + odds, LOOKS) for sign, odds in self.odds(seen, "text", " ", total).items()}

    @staticmethod
    def odds(seen: dict[str, int], start: str, gap: str, base: float) -> dict[str, float]:
        """By trait, how much its log odds differ from those of all elements."""
        traits = {key.split(gap, 1)[1] for key in list(seen) if key.startswith(start) and gap in key}
        yes, no = ({t: seen.get(f"{start}{label}{gap}{t}", 0) for t in traits} for label in (1, 0))
        return {t: math.log((yes[t] + math.exp(base / 2)) / (no[t] + math.exp(-base / 2))) - base for t in traits}

    def marginals(self, page: Page, signs: list[str | None]) -> list[float]:
        """Chance that each element belongs to the article, by sum-product up and down the tree."""
        n = len(page.tags)
        ties: list[tuple[float, float]] = [(0.0, 0.0)] * n
        up = [[1.0, 1.0] for _ in range(n)]
        sent = [(1.0, 1.0)] * n
        for i in range(n - 1, 0, -1):
            odds = []
            for parent in "01":
                table = self.ties[parent]
                own = [table[t] for t in traits(page.tags[i], page.names[i]) if t in table]
                odds.append(chance(self.base[parent] + sum(own)))
            ties[i] = (odds[0], odds[1])
            look = chance(self.signs.get(signs[i], 0.0)) if signs[i] else 0.5
            low, high = up[i][0] * (1 - look), up[i][1] * look
            scale = low + high
            up[i] = [low / scale, high / scale]
            sent[i] = tuple((1 - p) * up[i][0] + p * up[i][1] for p in ties[i])
            above = up[page.parents[i]]
            above[0] *= sent[i][0]
            above[1] *= sent[i][1]
            if above[0] + above[1] < 1e-100:
                above[0], above[1] = above[0] * 1e100, above[1] * 1e100
        found = [0.0] * n
        for i in range(1, n):
            # What the parent believes without this element's own message.
            parent = found[page.parents[i]]
            off, on = (1 - parent) / sent[i][0], parent / sent[i][1]
            low = (off * (1 - ties[i][0]) + on * (1 - ties[i][1])) * up[i][0]
            high = (off * ties[i][0] + on * ties[i][1]) * up[i][1]
            found[i] = high / (low + high)
        return found


def within(odds: float, most: float) -> float:
    return max(-most, min(most, odds))


def chance(odds: float) -> float:
    return 1 / (1 + math.exp(-within(odds, 12.0)))


def count_page(html: str, counts: Counter) -> None:
    """Add the label pairs and traits of a page that marks its own article."""
    page = read_page(html)
    labels = page.marked()
    if labels is None:
        return
    for i, sign in enumerate(page.signs(page.texts())):
        if sign:
            counts.update((f"text{labels[i]}", f"text{labels[i]} {sign}"))
        if i:
            pair = f"{labels[page.parents[i]]}{labels[i]}"
            counts.update(f"{pair} {trait}" for trait in traits(page.tags[i], page.names[i]))
            # That an article begins is told by its element alone, not by the parent.
            counts[pair] += page.tags[i] not in ARTICLE_TAGS


def train(pages: DataFrame, max_pages: int = 5_000, html_col: str = "html") -> ContentModel:
    """Fit the potentials on about ``max_pages`` pages that mark their article by HTML5 elements.

    Pages are picked by a hash of their html, so reruns agree. Without such
    pages the model knows only the usual names of menus, notices and the like.
    """

    def run(batches):
        for batch in batches:
            for part in text_slices(batch):
                counts: Counter = Counter()
                for html in part.column(0).to_pylist():
                    count_page(html.decode(), counts)
                if counts:
                    yield pa.RecordBatch.from_arrays([pa.array(list(counts)), pa.array(list(counts.values()))], ["key", "n"])

    part = min(1.0, max_pages / max(1, pages.count()))
    picked = pages.where(F.pmod(F.xxhash64(html_col), F.lit(1 << 40)) < int(part * (1 << 40)))
    counted = picked.where(F.col(html_col).isNotNull()).select(F.col(html_col).cast("binary")).mapInArrow(run, "key string, n long")
    return ContentModel({r["key"]: r["n"] for r in counted.groupBy("key").agg(F.sum("n").alias("n")).collect()})


def main_text(html: str, model: ContentModel) -> str:
    page = read_page(html)
    texts = page.texts()
    content = model.marginals(page, page.signs(texts))
    return "\n".join(text for node, text in texts if content[node] > 0.5)


def extract_main_text(pages: DataFrame, model: ContentModel, keep: list, html_col: str = "html") -> DataFrame:
    """Add ``text``, the article of each page, and ``n_chars``, its code points, to the columns ``keep``.

    Each block element gives one line; white space inside becomes one space.
    Menus, headers, footers, adverts, notices, forms and comments are left out.
    A page is read whole, however long.
    A null or empty page gives an empty text; repeated pages are read one by one.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def make_worker() -> Worker:
        def work(htmls: list[bytes | None]):
            texts = [main_text((html or b"").decode(), shared.value) for html in htmls]
            return texts, [len(text) for text in texts]

        return work

    return map_texts(pages, keep, html_col, {"text": "string", "n_chars": "long"}, make_worker)
