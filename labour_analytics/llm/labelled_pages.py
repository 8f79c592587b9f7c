"""Small web pages whose main blocks are marked, to train the extraction of main text.

All pages are made up.  An element with ``data-main`` holds main text.
"""

_WHOLE = (
    """<html><head><title>Harbour news</title></head><body><header><a href="/">Harbour news</a></header>
    <nav><ul><li><a href="/a">Home</a></li><li><a href="/b">Ships</a></li><li><a href="/c">Contact</a></li></ul></nav>
    <div class="ad">Buy two ropes today and get a third one for free, only while stocks last.</div>
    <article data-main><h1>New crane at the harbour</h1><p>The harbour has a new crane that lifts boats of up to forty
    tonnes. It was tested last week and will be in daily use from the start of the month.</p><p>It works.</p><p>The old
    crane goes to a museum, said the harbour master, where visitors can climb it on weekends.</p><p>End.</p></article>
    <footer>&copy; Harbour news. All pages were written by volunteers of the sailing club.</footer></body></html>""",
    """<body><div id="menu"><a href="/">Start</a> <a href="/recipes">Recipes</a></div><div class="cookie-notice">We use
    cookies to count our visitors. Press the button if you agree to that.</div><div class="content" data-main><h2>Pea
    soup</h2><p>Soak the peas overnight, then cook them for an hour with an onion and a bay leaf.</p><ul><li>300 g of
    peas</li><li>one onion</li></ul><p>Serve hot.</p><p>Leftovers keep for three days in a cool place, and taste better
    every time they are warmed up.</p></div><div class="comments"><h3>Comments</h3><p>I made this soup for my family and
    everybody had a second plate of it.</p><p>Too salty!</p></div><div class="footer">Imprint</div></body>""",
    """<body><nav>Home | About | Archive</nav><main data-main><section><h1>Why leaves turn red</h1><p>In autumn trees take
    back the green from their leaves, and other colours that were there all along come to light.</p><p>Not all do.</p>
    <blockquote>The maple is the most splendid of them.</blockquote></section></main><aside><h3>Related</h3><p>Ten trees
    that you can plant in a small garden, with notes on soil and light for every one of them.</p></aside>
    <form><p>Leave your address and we send you a letter every month.</p></form><footer>Contact us by mail.</footer></body>""",
    """<body><div class="top"><a href="/">Hill walks</a></div><p data-main>The path starts behind the church and climbs
    through a beech wood to a ridge with a view of both valleys.</p><p data-main>Bring water.</p><p data-main>From the
    ridge it is an hour to the hut, where soup and bread are sold from May to October.</p><div class="share"><a
    href="/s">Share</a> <a href="/m">Mail</a></div><div class="footer">&copy; Hill walks</div></body>""",
    """<body><header><h1>The daily loaf</h1><p>A diary about bread and the people who bake it in small towns.</p></header>
    <div class="sidebar"><p>Our new book is out, with fifty recipes for rye and wheat breads.</p><ul><li><a
    href="/1">Rye</a></li><li><a href="/2">Wheat</a></li></ul></div><div class="post" data-main><h2>A sour start</h2><p>Mix
    flour and water, and wait for five days while feeding the dough each morning.</p><p>That is all.</p></div><section
    id="comments"><article><p>Mine smelled of vinegar on the third day, is that a bad sign?</p></article><article><p>No.</p>
    </article></section><footer><p>Written in a kitchen. You may print these pages for your own use.</p></footer></body>""",
    """<body><nav><ul><li><a href="/x">News</a></li></ul></nav><div class="ad"><p>Cheap flights to the south, every day and
    from every town.</p></div><article data-main><h1>Council votes on bridge</h1><p>Yes.</p><p>The council voted for the new
    bridge by nine votes to four after a debate of three hours.</p><p>Works start in spring.</p><p>No date.</p></article>
    <aside class="promo">Read our weekly letter, with all votes of the council and what they mean for you.</aside>
    <footer>&copy; Town paper &middot; Printed on grey paper. Sold at every corner.</footer></body>""",
    """<body><div role="banner">Bird notes</div><div role="main" data-main><h1>A late swift</h1><p>On the last day of
    September a single swift flew over the old mill, weeks after all others had left.</p><p>It flew south.</p></div><div
    role="complementary"><p>Join our walks on Sunday mornings; binoculars can be borrowed.</p></div><div
    class="newsletter"><p>Get new notes by mail as soon as they are written.</p></div></body>""",
    """<body><div class="login"><form><label>Name</label><button>Log in</button></form></div><ul class="nav"><li>Forum</li>
    <li>Rules</li></ul><div class="footer"><p>All times are local times. This page was made in a tenth of a second.</p></div></body>""",
)

_MAIN = (
    """<article data-main><h1>Snow on the pass</h1><p>The road over the pass is closed until noon because of snow.</p><p>Use
    the tunnel.</p><p>More snow is expected at night, when the wind turns to the north and brings cold air.</p></article>""",
    """<main data-main><h2>Old clocks</h2><p>No.</p><p>The clock in the tower has one hand, as most clocks had in its time, and
    nobody missed the other one.</p><ul><li>wind it daily</li></ul></main>""",
    """<div class="post-content" data-main><p>A canoe needs little water and no harbour, which makes it the best boat for a
    small lake.</p><p>Mine leaks.</p><h3>Repair</h3><p>Dry the boat, then seal it with warm pitch.</p></div>""",
    """<h1 data-main>Two bridges</h1><p data-main>The first bridge was built of wood and burned down in its third year.</p><p
    data-main>Then came stone.</p><p data-main>It still stands, a little lower than it was.</p>""",
    """<div><article data-main><h1>Moss</h1><p>Moss has no roots. It drinks with its leaves, and can wait for rain for
    months.</p></article></div>""",
)

_OTHER = (
    """<aside><p>Order our calendar now, it has a picture for every week of the year.</p></aside>""",
    """<aside class="sidebar"><h3>Popular</h3><ul><li><a href="/1">Ten walks</a></li><li><a href="/2">Two lakes</a></li></ul></aside>""",
    """<div class="sidebar"><p>This site is run by three friends who like to be outside.</p></div>""",
    """<div class="ad">New boots for every foot, sent to your home within two days.</div>""",
    """<div id="ads"><p>Win a trip to the sea. Answer one question and you may be the one.</p></div>""",
    """<div class="cookie-banner"><p>We store cookies on your device. Read our rules if you want to know more.</p></div>""",
    """<div class="notice"><p>This page will be moved soon. Please change your bookmarks.</p></div>""",
    """<form><p>Write to us.</p><label>Your name</label><p>We answer within a week, except in summer.</p></form>""",
    """<section class="comments"><h3>Two comments</h3><p>I was there yesterday and it was as you say.</p><p>Thanks!</p></section>""",
    """<div id="comments"><article><p>You forgot the ferry, which runs on Sundays too.</p></article></div>""",
    """<header><h1>Out and about</h1><p>Notes from small journeys, with maps.</p></header>""",
    """<nav><ul><li><a href="/">Home</a></li><li>Maps</li></ul></nav>""",
    """<div class="menu"><a href="/">Home</a> <a href="/maps">Maps</a></div>""",
    """<footer><p>&copy; Out and about. Text and pictures may be used with our names.</p></footer>""",
    """<footer>Printed on paper. Made by hand. Write to us about mistakes.</footer>""",
    """<div class="related"><h3>Read on</h3><p>Where to sleep on the way, from huts to barns.</p></div>""",
)

#: Whole pages, and every main part between two others.
PAGES = _WHOLE + tuple(
    f"<body>{before}{main}{_OTHER[(i + j + 1) % len(_OTHER)]}</body>" for i, main in enumerate(_MAIN) for j, before in enumerate(_OTHER)
)
