"""Labelled example pages for the page model; all of them are made up.

``data-main`` says where the main text starts ("yes") and what inside it is none ("no"). In the
layouts, S stands for a short text, M for a sentence, L for a paragraph and A for a link.
"""

from __future__ import annotations

import random
import re

_LAYOUTS = [
    "<head><title>M</title></head><body><nav><ul><li>A</li><li>A</li><li>A</li></ul></nav><div class=ad>M</div>"
    "<article data-main=yes><h1>M</h1><p>M</p><p>L</p><p>S</p><p>L</p></article><footer>M</footer></body>",
    "<head><title>M</title></head><body><header><h1>S</h1><nav>A A A</nav></header><div class=cookie-notice><p>M</p><button>S</button></div>"
    "<main data-main=yes><h1>M</h1><p>L</p><h2>S</h2><p>L</p><ul><li>M</li><li>S</li></ul><p>M</p>"
    "<aside data-main=no><h3>S</h3><p>M</p><ul><li>A</li><li>A</li></ul></aside></main><footer><p>S</p><ul><li>A</li><li>A</li></ul></footer></body>",
    "<head><title>S</title></head><body><div id=header><div class=logo>A</div><div class=menu><ul><li>A</li><li>A</li></ul></div></div>"
    "<div id=content data-main=yes><h1>M</h1><p>L</p><p>M</p><blockquote>M</blockquote><p>L</p></div>"
    "<div id=sidebar><h3>S</h3><ul><li>A</li><li>A</li><li>A</li></ul><p>M</p></div><div id=footer>M A</div></body>",
    "<head><title>M</title></head><body><div class=wrapper><nav>A A</nav><article data-main=yes><h1>M</h1><p>L</p><div class=ad data-main=no>M</div><p>L</p><p>S</p></article>"
    "<section class=comments><h2>S</h2><div class=comment><p>M</p></div><div class=comment><p>L</p></div><form><label>S</label><button>S</button></form></section></div>"
    "<footer>M</footer></body>",
    "<head><title>M</title></head><body><header>A A A</header><div class=post-body data-main=yes><h2>M</h2><p>M</p><p>L</p><pre>M</pre><p>M</p><table><tr><td>S</td><td>S</td></tr></table></div>"
    "<div class=related><h3>S</h3><p>A</p><p>A</p></div><div class=newsletter><p>M</p><form><label>S</label></form></div><footer>S</footer></body>",
    "<head><title>M</title></head><body><div class=banner><p>M</p></div><article data-main=yes><header><h1>M</h1></header><section><h2>S</h2><p>L</p><p>S</p></section><section><h2>S</h2><p>L</p></section>"
    "<section class=comments data-main=no><h3>S</h3><p>L</p><p>M</p></section><footer data-main=no>A S</footer></article><aside><p>L</p></aside><footer>M</footer></body>",
    "<head><title>S</title></head><body><p class=notice>M</p><main data-main=yes><p>S</p></main><form><p>M</p><label>S</label></form><footer>L</footer></body>",
    "<head><title>M</title></head><body><nav><ul><li>A</li><li>A</li></ul></nav><div class=ad>L</div><article data-main=yes><h1>S</h1><p>S</p><p>M</p></article><div class=comments><p>L</p><p>L</p></div><footer>M</footer></body>",
    "<head><title>M</title></head><body><nav><ul><li>A</li><li>A</li></ul></nav><aside><p>M</p></aside><div data-main=yes><h1>M</h1><p>L</p><p>L</p><p>M</p><p>L</p></div><div><p>A A A</p></div><footer>M</footer></body>",
    "<head><title>M</title></head><body><div class=sidebar><p>L</p></div><div class=article-body data-main=yes><p>L</p><aside data-main=no>S</aside><p>M</p><form data-main=no>S</form></div></body>",
]
_LENGTHS = {"S": (3, 40), "M": (30, 160), "L": (160, 1500), "A": (3, 25)}


def labelled_pages(variants: int = 12) -> list[str]:
    """Each layout with ``variants`` different lengths of its texts."""
    draw = random.Random(7)

    def text(found: re.Match) -> str:
        size = draw.randint(*_LENGTHS[found[0]])
        words = ("word " * (size // 5 + 1))[:size].strip()
        return f"<a href=x>{words}</a>" if found[0] == "A" else words

    return [re.sub(r"(?<=[> ])[SMLA](?=[< ])", text, layout) for layout in _LAYOUTS for _ in range(variants)]
