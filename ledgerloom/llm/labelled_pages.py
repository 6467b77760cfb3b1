"""Small labelled web pages that the content model is trained on.

They are made up, one per common layout.  ``data-main`` marks an element whose
text is content, ``data-not`` one inside it that is not.
"""

_P = "Rivers carry sand from the hills to the sea, and over many years the sand builds new land along the shore, where reeds soon grow."
_Q = "In spring the water rises, the fields lie under it for weeks, and the farmers wait, as they always have, for the first dry day."
_R = "The old bridge was closed last week. Engineers had found two cracks in its western arch, and repairs will take until autumn."
_S = "Bread was baked in the village oven on Saturdays only, so each family marked its loaves with a sign of its own."
_MENU = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/about">About us</a></li></ul>'

PAGES = [
    f"""<html><head><meta charset="utf-8"></head><body><nav>{_MENU}</nav><div class="ad">Buy two lamps today and pay for one only.</div>
    <article data-main><h1>River land</h1><p><b>{_P}</b></p><p>{_Q}</p><p>Short end.</p></article>
    <footer>&copy; river.example &middot; All rights reserved.</footer></body></html>""",
    f"""<html><body><header><h1>The Shore Paper</h1><p>News from the coast, every day of the week.</p>{_MENU}</header><main data-main><h1>New land</h1>
    <p>{_P} <a href="/x">More</a> on this.</p><ul><li>Sand moves with the water.</li><li>Reeds hold it.</li></ul><blockquote>{_Q}</blockquote>
    <aside data-not><h2>Related</h2><p>{_Q}</p></aside><table><tr><td>Year</td><td>Height</td></tr></table></main>
    <section class="comments"><h2>Comments</h2><div class="comment"><p>{_P}</p></div><div class="comment"><p>I liked this a lot, thanks!</p></div></section>
    <footer><p>{_Q}</p></footer></body></html>""",
    f"""<html><body><div class="cookie-notice"><p>We use cookies to make this page work well. By reading on you agree to our terms, which you find below.</p>
    <button>Accept</button></div><div id="header"><a href="/">Shore</a></div><div id="menu">{_MENU}</div>
    <div id="content" data-main><h2>On reeds</h2><p>{_Q}</p><div><p>{_P}</p></div><h3>Why</h3><p>Nobody knows.</p><pre>a = b</pre>
    <div class="share" data-not><a href="/s">Share this</a></div><div class="advertisement" data-not><p>{_P}</p></div>
    <form data-not><label>Your mail</label><p>Sign up for our letter and never miss a story from the coast.</p><input><button>Go</button></form></div>
    <div class="sidebar"><h3>Popular</h3><p>{_P}</p>{_MENU}</div><div id="footer"><p>{_Q}</p></div></body></html>""",
    f"""<html><body><div class="banner"><span>{_Q}</span></div><div class="wrapper"><div class="post" data-main><h1>Tides</h1><div class="entry-content">
    {_P}<br>{_Q}<ol><li>First the moon.</li><li>Then the sun.</li></ol><figure><figcaption>The bay at noon.</figcaption></figure></div>
    <nav data-not class="pagination"><a href="/2">Next page</a></nav></div><div id="comments"><h3>Replies</h3><ol><li><p>{_Q}</p></li><li><p>{_P}</p></li></ol>
    <form><textarea></textarea><button>Send</button></form></div><div class="related"><h3>More stories</h3><p>{_P}</p></div></div></body></html>""",
    f"""<html><body><nav>{_MENU}</nav><article data-main><header><h1>Storm</h1></header><section><h2>Night</h2><p>{_P}</p></section><section><p>{_Q}</p>
    <div class="newsletter" data-not><p>{_Q}</p></div></section><footer data-not><p>Filed under weather. {_Q}</p></footer></article>
    <aside><p>{_P}</p></aside><form><p>Search the whole site for stories and pictures.</p><input></form></body></html>""",
    f"""<html><body><div role="alert"><p>{_P}</p></div><div role="main" data-main><p>{_Q}</p><p>Yes.</p><dl><dt>Ebb</dt><dd>Water goes out.</dd></dl></div>
    <div role="complementary"><p>{_Q}</p></div><div class="modal popup"><p>{_P}</p></div><div class="copyright">{_Q}</div></body></html>""",
    f"""<html><body><p data-main>{_P}</p><p data-main>{_Q}</p><h2 data-main>Later</h2><p data-main>All was calm.</p><footer>{_P}</footer></body></html>""",
    f"""<html><body><nav>{_MENU}</nav><article data-main><h1>The bridge</h1><p>{_R}</p><p><a href="/report">{_S}</a></p>
    <ul><li><a href="/a">How the arch was built in a single summer</a></li><li><a href="/b">What the engineers found</a></li></ul></article>
    <div class="related"><a href="/c">{_R}</a></div><footer><a href="/d">Imprint and contact</a></footer></body></html>""",
    f"""<html><body><div><a href="/">Home</a> <a href="/all">All texts</a></div><div data-main><div>{_S}</div><div>{_R}</div></div></body></html>""",
    f"""<div data-main>{_R}</div>""",
    f"""<body><div><a href="/">Home</a> <a href="/all">All texts</a></div><div data-main>{_S}</div><div data-main>{_Q}</div></body>""",
    f"""<body><div><a href="/">Home</a></div><div data-main>{_R}</div><div data-main>{_P}</div><div class="footer">{_S}</div></body>""",
    f"""<table><tr><td><a href="/">Home</a> <a href="/all">All texts</a></td><td data-main>{_P}</td></tr></table>""",
    f"""<p data-main>{_P} {_S}</p>""",
    f"""<body><div data-main>{_S}<br><br>{_R} <a href="/e">{_S}</a></div><div class="footer">{_R}</div></body>""",
    f"""<p data-main><a href="/f">{_R}</a></p><p data-main>{_S}</p><p data-main>Bread.</p>""",
    f"""<html><body><table><tr><td>{_MENU}</td><td data-main><b>Oven</b><br>{_S}<div>{_R}</div></td></tr></table></body></html>""",
]
