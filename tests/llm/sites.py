"""Synthetic websites whose markup gives few or no hints about the main content."""

import random

from tests.llm.corpus import random_text

STYLES = ("semantic", "named", "cryptic", "numbered", "bare", "table", "breaks")
_TAGS = {
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "post": "article",
}


def make_site_page(style: str, site_id: int, page_number: int) -> tuple[str, str]:
    """Return a page's HTML and main text. Like the article, comments and teasers are unique; they are often longer."""
    layout_rng = random.Random(site_id)
    page_rng = random.Random(f"{site_id}/{page_number}")

    def unique_text(min_words: int, max_words: int) -> str:
        return random_text(page_rng.random(), page_rng.randint(min_words, max_words))

    def render_element(role: str, inner_html: str) -> str:
        attrs_by_style = {
            "semantic": f" class={role}",
            "named": f" class={role}",
            "cryptic": f" class={random_text((site_id, role), 1)}",
            "numbered": f" id=c{sum(map(ord, role))}",
        }
        tag = _TAGS.get(role, "div") if style == "semantic" else "div"
        return f"<{tag}{attrs_by_style.get(style, '')}>{inner_html}</{tag}>"

    blocks = [
        unique_text(3, 9),
        *(unique_text(8, 90) for _ in range(page_rng.randint(1, 8))),
    ]
    advert = render_element(
        "advert", random_text((site_id, "advert", page_rng.randrange(3)), 10)
    )
    if style == "breaks":
        body = "<br><br>".join(blocks[1:])
    else:
        body = f"<p>{blocks[1]}</p>{advert}" + "".join(
            f"<p>{block}</p>" for block in blocks[2:]
        )
    comment_items = "".join(
        render_element(
            "comment", f"<b>{unique_text(1, 2)}</b><p>{unique_text(5, 60)}</p>"
        )
        for _ in range(page_rng.randint(0, 8))
    )
    comments = render_element(
        "comments",
        f"<h3>Comments</h3>{comment_items}<form><textarea>Your words</textarea></form>",
    )
    comments_in_post = layout_rng.random() < 0.5
    post = render_element(
        "post", f"<h1>{blocks[0]}</h1>{body}{comments * comments_in_post}"
    ) + comments * (not comments_in_post)
    sidebar = render_element(
        "sidebar",
        "".join(
            f"<a href=/x>{unique_text(3, 7)}</a><p>{unique_text(8, 25)}</p>"
            for _ in range(3)
        ),
    )
    columns = layout_rng.sample([post, sidebar], 2)
    columns_html = (
        "<table><tr><td>{}<td>{}</table>".format(*columns)
        if style == "table"
        else render_element("page", "".join(columns))
    )
    menu = render_element(
        "menu",
        " | ".join(
            f"<a href=/{word}>{word}</a>"
            for word in random_text((site_id, "menu"), 6).split()
        ),
    )
    header_html = render_element(
        "cookies", f"<p>{random_text((site_id, 'cookies'), 40)}</p>"
    ) + render_element("header", f"<h2>Site {site_id}</h2>{menu}")
    return (
        f"<body>{header_html}{columns_html}{render_element('footer', random_text((site_id, 'footer'), 30))}",
        "\n\n".join(blocks),
    )
