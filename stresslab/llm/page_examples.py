"""Labelled pages for training the page extractor. They are made up; each stands for a common layout.

Every layout is filled with ordinary, long, very short and unpunctuated text, so that a page is judged by
its structure and not by the kind of prose it holds.

``data-main="1"`` marks an element whose text is main text, ``data-main="0"`` one inside it that is not.
Elements inherit the mark; without one they are not main text."""

_TEXTS = [
    ("The council met on Tuesday evening, and after three hours of debate it approved the plan, which sets aside "
         "money for two new bridges, a library and the repair of the old harbour wall.", "Work on the first bridge will start in spring, said the mayor."),
    ("bridge bridge bridge wall wall wall " * 30, "WORK STARTS! IN SPRING! WORK STARTS!"),
    ("Rain fell.", "Yes"),
    ("It rained on the harbour, and nobody came. " * 60, "A short line, no more."),
]
_LINKS = "".join(f'<li><a href="/{x}">{x}</a></li>' for x in ("Home", "News", "Sport", "Culture", "Contact"))


def labelled_pages(long: str, mid: str) -> list[str]:
    """The layouts, filled with a longer and a shorter piece of text."""
    return [
        f'<body><nav><ul>{_LINKS}</ul></nav><div class="ad">Buy two lamps, pay for one.</div><article data-main="1"><h1>New bridges</h1>'
        f'<p>{long}</p><p>Yes.</p><p>{mid}</p></article><footer>&copy; Harbour News. All rights reserved.</footer></body>',
        f'<body><header><h2>Harbour News</h2><ul class="menu">{_LINKS}</ul></header><main><article data-main="1"><header><h1>Bridges</h1></header>'
        f'<p>{mid}</p><aside data-main="0" class="related"><h3>More</h3><ul>{_LINKS}</ul></aside><p>{long}</p><blockquote><p>It is time.</p>'
        f'</blockquote></article><section id="comments"><h3>Comments</h3><div class="comment"><p>{mid} I do not believe a word of it.</p></div>'
        f'<div class="comment"><p>Nice.</p></div></section></main><footer><p>Imprint</p></footer></body>',
        f'<body><div id="header"><a href="/">Start</a></div><div id="sidebar"><h3>Popular</h3><ul>{_LINKS}</ul><p>Weather: rain.</p></div>'
        f'<div id="content" data-main="1"><h1>Harbour</h1><p>{long}</p><h2>Costs</h2><ul><li>Two bridges, nine million.</li><li>One wall.</li></ul>'
        f'<p>Done.</p><div data-main="0" class="share"><a href="/s">Share</a> <a href="/t">Send</a></div></div><div id="footer">Contact us</div></body>',
        f'<body><div class="cookie-notice"><p>We use cookies to improve this site, as our policy explains in detail.</p><button>Accept</button></div>'
        f'<div class="wrapper"><div class="post entry" data-main="1"><h2>A walk</h2><p>{mid}</p><p>{long}</p><form data-main="0"><p>Subscribe to our '
        f'newsletter and never miss a story.</p><input name="mail"></form><p>Then it rained.</p></div><div class="widget"><p>About me: I walk.</p></div>'
        f'</div><div class="footer"><p>Made by hand.</p></div></body>',
        f'<body><div class="topbar">{_LINKS}</div><section class="story" data-main="1"><h1>Table</h1><p>{long}</p><table><tr><th>Year</th><th>Ships</th>'
        f'</tr><tr><td>1999</td><td>12</td></tr></table><div data-main="0" class="banner ads"><p>Sponsored: sail with us, the finest ships.</p></div>'
        f'<p>{mid}</p><figure><figcaption>The wall in May.</figcaption></figure></section><div class="comments"><div class="reply"><p>{long}</p>'
        f'</div><form><label>Your comment</label><textarea></textarea></form></div></body>',
        f'<body><form class="search"><input><button>Search</button></form><div><div><div data-main="1"><h1>Plain</h1><p>{long}</p><p>{mid}</p><p>Why?</p>'
        f'<pre>a = 1</pre></div></div></div><div><a href="/a">Terms</a> <a href="/b">Privacy</a></div></body>',
        f'<body><main data-main="1"><h1>Notes</h1><p>Rain.</p><p>{mid}</p><div><p>{long}</p></div><nav data-main="0" class="pager"><a href="/2">Next</a></nav>'
        f'</main><aside><p>{mid} Read it in our other paper.</p></aside><footer><div class="legal"><p>{mid}</p></div></footer></body>',
    ]


PAGES = [page for long, mid in _TEXTS for page in labelled_pages(long, mid)]
