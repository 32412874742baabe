"""Synthetic pages modelled on common site builders, held out to evaluate the extractor.

These pages have not influenced the features or the training data, and must not. Fix an extraction
error here only with a change that is justified by other pages.
"""

from tests.llm.corpus import prose

TITLE = "A report from the field"
SUBHEADING = "What came next"
FIRST, SECOND, THIRD, FOURTH = (
    f"{prose(40 + n, size)}." for n, size in enumerate([45, 70, 9, 55])
)
ARTICLE = [TITLE, FIRST, SECOND, SUBHEADING, THIRD, FOURTH]

_START = f"<p>{FIRST}</p><p>{SECOND}</p>"
_END = f"<p>{THIRD}</p><p>{FOURTH}</p>"
_BODY = f"{_START}<h2>{SUBHEADING}</h2>{_END}"
_LINKS = "".join(
    f'<li class="it"><a href="/{n}">{prose(n, 2)}</a></li>' for n in range(7)
)
_NOTE = f"{prose(60, 14)}."
_PITCH = f"{prose(61, 35)}."


def _render_replies(template: str) -> str:
    return "".join(
        template.format(prose(70 + n, 2), f"{prose(80 + n, 25 * n + 5)}.")
        for n in range(5)
    )


UNSEEN_LAYOUTS = {
    "blog engine": f"""<div id="page" class="site"><a class="skip-link" href="#c">Skip</a>
        <header id="masthead" class="site-header"><p class="site-title">Notes</p><p>{_NOTE}</p>
        <nav><ul>{_LINKS}</ul></nav></header><main id="primary" class="site-main">
        <article class="post-12 post hentry"><header class="entry-header">
        <h1 class="entry-title">{TITLE}</h1></header><div class="entry-content">{_BODY}
        <div class="sharedaddy"><h3>Share this:</h3><ul>{_LINKS}</ul></div></div></article>
        <div id="comments" class="comments-area"><h2>5 thoughts on this</h2><ol>
        {_render_replies('<li class="comment"><article><footer>{}</footer><p>{}</p></article></li>')}
        </ol></div></main><aside class="widget-area"><p>{_PITCH}</p></aside></div>""",
    "wiki": f"""<div id="mw-head"><ul>{_LINKS}</ul></div><div id="content" role="main">
        <div id="siteNotice">{_NOTE}</div><h1 id="firstHeading">{TITLE}</h1><div id="bodyContent">
        <div class="parser-output">{_START}<div id="toc"><ul>{_LINKS}</ul></div>
        <h2><span class="mw-headline">{SUBHEADING}</span></h2>{_END}</div></div></div>
        <div id="footer"><ul><li>{_PITCH}</li></ul></div>""",
    "manual": f"""<div class="wy-grid"><nav class="wy-side"><ul>{_LINKS}</ul></nav>
        <section class="wy-wrap"><div class="rst"><div role="navigation"><ul>{_LINKS}</ul></div>
        <div role="main" class="document"><section id="report"><h1>{TITLE}</h1>{_START}
        <section id="next"><h2>{SUBHEADING}</h2>{_END}</section></section></div>
        <footer><p>{_NOTE}</p></footer></div></section></div>""",
    "newspaper": f"""<div class="gdpr-banner"><p>{_PITCH}</p></div><header><ul>{_LINKS}</ul>
        </header><main><article><div class="article__head"><h1>{TITLE}</h1></div>
        <div class="article__body">{_START}<div class="ad-slot"><p>Advertisement</p></div>
        <h2>{SUBHEADING}</h2><p>{THIRD}</p><aside class="promo-box"><p>{_NOTE}</p></aside>
        <p>{FOURTH}</p></div></article><section><h2>Most read</h2><ol>{_LINKS}</ol></section>
        </main><footer>&copy; {_NOTE}</footer>""",
    "generated classes": f"""<div id="root"><div class="a b c"><div class="dq"><ul>{_LINKS}</ul>
        </div><article><div class="l"><section><div class="fz gh"><h1 class="pw">{TITLE}</h1>
        <p class="mq mr">{FIRST}</p><p class="mq mr">{SECOND}</p><h2 class="nm">{SUBHEADING}</h2>
        <p class="mq ok">{THIRD}</p><p class="mq mr">{FOURTH}</p></div></section></div></article>
        <div class="qx"><h2>Written by</h2><p>{_PITCH}</p></div></div></div>""",
    "grid": f"""<div class="navbar navbar-dark"><ul>{_LINKS}</ul></div><div class="container">
        <div class="row"><div class="col-md-8"><h1 class="mt-4">{TITLE}</h1>{_BODY}</div>
        <div class="col-md-4"><div class="card"><h5>About</h5><p>{_NOTE}</p></div>
        <div class="card"><h5>Topics</h5><ul>{_LINKS}</ul></div></div></div></div>
        <div class="py-5 bg-dark"><p>Copyright &copy; {prose(5, 3)}</p></div>""",
    "nineties": f"""<center><table width="700"><tr><td colspan="2"><font size="5">My page</font>
        <tr><td><a href="/1">Home</a><br><a href="/2">Links</a><br><a href="/3">Guest book</a>
        <td><h1>{TITLE}</h1>{_BODY}<tr><td colspan="2"><small>Last changed in May</small>
        </table></center>""",
    "bare": f"""<p><a href="/">Home</a> | <a href="/all">Archive</a></p><h1>{TITLE}</h1>{_BODY}
        <hr><address>&copy; {prose(6, 3)}</address>""",
    "hosted blog": f"""<div id="outer-wrapper"><div id="header-wrapper"><h1>Notes</h1></div>
        <div id="main-wrapper"><div class="post hentry"><h3 class="post-title">{TITLE}</h3>
        <div class="post-body entry-content">{_BODY}</div><div class="post-footer">{_NOTE}</div>
        </div><div class="comments"><h4>5 comments:</h4><dl>
        {_render_replies("<dt>{}</dt><dd><p>{}</p></dd>")}</dl></div></div>
        <div id="sidebar-wrapper"><h2>About me</h2><p>{_PITCH}</p><ul>{_LINKS}</ul></div></div>""",
    "letter": f"""<div class="main-menu"><ul>{_LINKS}</ul></div><div class="single-post">
        <article class="typography"><div class="post-header"><h1>{TITLE}</h1></div>
        <div class="available-content"><div class="markup">{_START}
        <div class="subscription-widget"><p>{_NOTE}</p><form><input></form></div>
        <h2>{SUBHEADING}</h2>{_END}</div></div></article><div id="discussion"><h4>Discussion</h4>
        {_render_replies('<div class="c"><div>{}</div><div><p>{}</p></div></div>')}</div></div>""",
}
