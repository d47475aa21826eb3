"""Synthetic HTML test pages with random layouts and their ground-truth main text."""

from __future__ import annotations

import random


def random_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a page that uses landmark elements, class names or neither."""
    rng, main_text_parts = random.Random(seed), []
    style = rng.choice(["landmarks", "landmarks", "names", "plain"])

    def make_text(min_words: int, max_words: int, suffix: str = "") -> str:
        return (
            " ".join(
                f"w{rng.randrange(10**5):05}"
                for _ in range(rng.randint(min_words, max_words))
            )
            + suffix
        )

    def add_content(
        tag: str,
        min_words: int,
        max_words: int,
        suffix: str = "",
        link_prob: float = 0.05,
    ) -> str:
        main_text_parts.append(make_text(min_words, max_words, suffix))
        return (
            f"<{tag}><a href=x>{main_text_parts[-1]}</a></{tag}>"
            if rng.random() < link_prob
            else f"<{tag}>{main_text_parts[-1]}</{tag}>"
        )

    def make_element(
        tag: str, class_names: str, inner_html: str, include_prob: float = 1.0
    ) -> str:
        tag = tag if style == "landmarks" else "div"
        class_name = rng.choice(class_names.split())
        has_class = style != "plain" and (
            tag in ("div", "section") or rng.random() < 0.3
        )
        return (
            f"<{tag}{f' class={class_name}' * has_class}>{inner_html}</{tag}>"
            if rng.random() < include_prob
            else ""
        )

    def make_links() -> str:
        return (
            "<ul>"
            + "".join(
                f"<li><a href=x>{make_text(1, 6)}</a>" for _ in range(rng.randint(2, 6))
            )
            + "</ul>"
        )

    def make_boilerplate() -> str:
        return rng.choice(
            [f"<p>{make_text(6, 60, '.')}</p>", make_text(2, 15, rng.choice(["", "."]))]
        )

    def make_comments(include_prob: float) -> str:
        comments = (
            f"<div><b>{make_text(1, 2)}</b><p>{make_text(4, 70, '.')}</p></div>"
            for _ in range(rng.randint(1, 4))
        )
        inner_html = f"<h3>{make_text(1, 2)}</h3>{''.join(comments)}"
        return make_element(
            "section",
            "comments user-comments comment-list-area",
            inner_html,
            include_prob,
        )

    def make_passage() -> str:
        builders = [
            lambda: add_content("p", 12, 90, ".", 0),
            lambda: add_content("p", 1, 8, rng.choice(["", "."]), 0.2),
            lambda: "<ul>"
            + add_content("li", 1, 12)
            + add_content("li", 1, 12)
            + "</ul>",
            lambda: "<table><tr>"
            + add_content("td", 1, 3, link_prob=0)
            + add_content("td", 1, 3, link_prob=0)
            + "</table>",
            lambda: make_element(
                "div",
                "ad promo-box cookie-notice inline-ad-slot",
                make_boilerplate(),
                style != "plain",
            ),
            lambda: make_element(
                rng.choice(["aside", "form"]),
                "widget signup",
                make_boilerplate(),
                style != "plain",
            ),
        ]
        extra_blocks = (
            builder()
            for builder in rng.choices(
                builders, [8, 2, 1, 1, 1, 1], k=rng.randint(0, 5)
            )
        )
        return builders[0]() + "".join(extra_blocks) + builders[0]()

    def make_article() -> str:
        title = add_content("h1", 1, 9, link_prob=0)
        if style != "plain" and rng.random() < 0.4:
            title = make_element(
                "header", "post-header", f"{title}<p>{make_text(2, 6)}</p>"
            )
        body = make_passage()
        for _ in range(rng.randint(0, 2)):
            section = add_content("h2", 1, 5, link_prob=0) + make_passage()
            topics = "methods results discussion social-effects search related-studies"
            body += (
                make_element("section", topics, section)
                if style == "landmarks"
                else section
            )
        footer = make_element("div", "share related-posts", make_links(), 0.4)
        footer += (
            make_element("footer", "post-footer", make_boilerplate(), 0.3)
            + make_comments(0.2)
            if style != "plain"
            else ""
        )
        return make_element(
            "article", "post story entry-content", title + body + footer
        )

    header_html = make_element(
        "header",
        "site-header masthead",
        f"<h2>{make_text(1, 3)}</h2>{make_text(2, 8)}",
        0.7,
    )
    header_html += make_element(
        "nav", "menu top-nav", make_links(), 0.9
    ) + make_element("div", "cookie-banner consent popup", make_boilerplate(), 0.4)
    main_html = make_article()
    if style == "landmarks" and rng.random() < 0.5:
        if rng.random() < 0.4:
            main_html += f"<article>{add_content('h2', 1, 6, link_prob=0)}{add_content('p', 5, 30, '.', 0)}</article>"
        main_html = f"<main>{main_html}{make_element('div', 'related pager more', make_links() + make_boilerplate(), 0.4)}</main>"
    teaser = make_element(
        "article",
        "teaser",
        f"<h3><a href=x>{make_text(3, 8)}</a></h3><p>{make_text(5, 25, '.')}</p>",
    )
    trailing_html = make_comments(0.5) + make_element(
        "div", "recommended trending more", teaser, 0.4
    )
    trailing_html += make_element(
        "aside", "sidebar side", make_boilerplate() + make_links(), 0.6
    ) + make_element("footer", "footer copyright", make_boilerplate(), 0.8)
    wrapper = rng.choice(
        [
            "{}",
            "{}",
            "<div>{}</div>",
            "<div class=with-sidebar>{}</div>",
            "<form>{}</form>",
        ]
    )
    return header_html + wrapper.format(main_html + trailing_html), " ".join(
        main_text_parts
    )
