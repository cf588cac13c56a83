"""Pages, archives, shards and embeddings, on small inputs made up by the tests."""

import hashlib

import numpy as np

from adlytics.llm import near_vectors, reshard, warc
from adlytics.llm.main_text import main_text
from adlytics.session import run_folder

STORY = "It was the day on which all of the people came to the square, and there they waited for the news of the war. " * 2


def test_main_text():
    page = f"""<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><header>Site</header>
      <div class="cookie-notice">We use cookies and that is the law of the land in which you are.</div>
      <article><h1>News &amp; more</h1><p>{STORY}<br>Next&nbsp;line<p>Short.<script>if (a<b) x("</p>")</script>
      <form>Name <input></form><aside>{STORY}</aside></article>
      <section id="comments"><p>{STORY}</p></section><footer>&copy; us</footer></body></html>"""
    story = " ".join(STORY.split())
    assert main_text(page) == f"News & more\n\n{story} Next line\n\nShort."
    assert main_text(None) == main_text("") == main_text("<p") == ""
    assert main_text(f"<div>{STORY}</div><div><a>One</a> <a>Two</a></div>") == story


def test_main_text_in_languages_without_stop_words():
    russian = "Вчера вечером жители города собрались на площади, чтобы услышать последние новости о реке и мостах. " * 2
    chinese = "昨天晚上城里的居民聚集在广场上，想听听关于河流和桥梁的最新消息，市长说明天早上大家都会知道结果，请耐心等待并注意安全。" * 2
    notice = "<div class=cookie-notice>We use cookies and that is the law of the land in which you are, as it was for all of us.</div>"
    for text in (russian.strip(), chinese):
        menu = "".join(f"<li><a href=/{i}>{text[:12]}</a></li>" for i in range(8))
        page = f"<body><ul>{menu}</ul><div>{text}</div><div>{text}</div>{notice}<ul>{menu}</ul></body>"
        assert main_text(page) == f"{text}\n\n{text}"


def test_linked_sentences_of_an_article():
    story = " ".join(STORY.split())
    links = "<ul><li><a href=/1>More news</a></li><li><a href=/2>Old news of the town</a></li></ul>"
    page = f"<article><p>{STORY}</p><p><a href=/x>This is what they said of it on that day.</a></p><p>{STORY}</p></article>{links}"
    assert main_text(page) == f"{story}\n\nThis is what they said of it on that day.\n\n{story}"


def test_main_text_in_wrappers_named_like_furniture():
    story = " ".join(STORY.split())
    furniture = f'<div class="cookie-notice">{STORY}</div>'
    comments = f'<ol id="comments"><li class="comment"><article class="comment-body"><p>{STORY * 5}</p></article></li></ol>'
    for wrapper in ("div class='layout with-sidebar'", "div class='site no-sidebar'", "article class='post category-social'", "div id=social-page"):
        name = wrapper.split()[0]
        page = f"<body><{wrapper}><h1>News</h1><p>{STORY}</p><p>{STORY}</p>{furniture}{comments}</{name}><div class=ad>Buy</div></body>"
        assert main_text(page) == f"News\n\n{story}\n\n{story}", wrapper
    # Short pages, and a menu left open in a named element.
    assert main_text("<div class='sidebar-right'><main><p>Short.</p></main></div>") == "Short."
    assert main_text("<div class=ad>Buy this, it is the best there is.</div><article><p>Short.</article>") == "Short."
    assert main_text(f"<div class=ad><nav>Menu<div>x</div></div><p>{STORY}</p>") == story


def test_archives_round_trip(spark):
    long = "<p>ä</p>" * 200
    pages = [(1, "http://a/ b", long), (2, None, long), (3, "http://c", "short"), (4, "http://d", "short"), (5, "e", None), (None, "f", long)]
    folder = run_folder(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(rows) == 6
    assert rows["<urn:page:1>"].record_type == "revisit" and rows["<urn:page:1>"].refers_to == "<urn:page:2>"
    assert bytes(rows["<urn:page:2>"].payload).decode() == long and rows["<urn:page:1>"].payload_bytes == len(long.encode())
    assert rows["<urn:page:2>"].payload_digest == "sha1:" + hashlib.sha1(long.encode()).hexdigest()
    assert rows["<urn:page:5>"].payload_bytes == 0 and rows["<urn:page:1>"].target_uri == "http://a/%20b"
    revisits = warc.read_archives(spark, folder, payload=False).where("record_type = 'revisit'")
    assert [r.record_id for r in revisits.collect()] == ["<urn:page:1>"]


def test_transfers_move_as_little_as_possible():
    moved = reshard.cheapest_transfers(np.array([10, 0, 5]), np.array([5, 5, 5]))
    assert moved.tolist() == [[5, 5, 0], [0, 0, 0], [0, 0, 5]]
    # Direct moves are dear here, so two cheap ones replace one of them.
    costs = np.array([[0, 1, 9], [9, 0, 1]])
    assert reshard.cheapest_transfers(np.array([4, 4]), np.array([0, 4, 4]), costs).tolist() == [[0, 4, 0], [0, 0, 4]]


def test_blocks_even_out():
    blocks = [(b, 0 if b < 900 else 1, 10 + b % 7) for b in range(1000)]
    plan = reshard.plan_transfers(blocks, 4)
    shard = {b: s for b, s, _ in blocks} | {t.block: t.target for t in plan}
    sizes = np.bincount([shard[b] for b, _, _ in blocks], weights=[n for _, _, n in blocks])
    assert sizes.max() - sizes.min() <= 40
    assert reshard.plan_transfers([], 4) == []


def test_heavy_blocks_and_removed_shards():
    def shares(heavy, old, new):
        small = (10_000 - sum(heavy)) // (old * 100)
        blocks = [(n, 0, size) for n, size in enumerate(heavy)] + [(10 + n, n % old, small) for n in range(old * 100)]
        shard = {b: s for b, s, _ in blocks} | {t.block: t.target for t in reshard.plan_transfers(blocks, new)}
        return np.bincount([shard[b] for b, _, _ in blocks], weights=[n for _, _, n in blocks]) / sum(n for _, _, n in blocks)

    assert shares([3000, 1000], 8, 8).max() <= 0.34
    assert shares([1000, 1000], 8, 8).max() <= 0.13
    assert len(shares([], 8, 7)) == 7 and shares([], 8, 7).max() <= 0.145
    # A single large block in the shard that goes, and one in a shard that stays.
    assert reshard.plan_transfers([(0, 7, 100), (1, 0, 100)], 7)[0].target in range(1, 7)


def test_near_vectors(spark):
    rng = np.random.default_rng(8)
    base = rng.standard_normal((600, 24))
    near = base[:60] + 0.1 * rng.standard_normal((60, 24))
    points = np.concatenate([base, near, 3 * base[:5], base[:5], base[:5]])
    odd = [None, [], [0.0] * 24, [None, 1.0], [float("nan")] * 24, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*points.tolist(), *odd])]
    found = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert sum(found[i].n_links for i in range(len(points))) >= 0.99 * links.sum()
    assert all(found[i].n_links <= n for i, n in enumerate(links))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(points), len(rows)))
    assert found[600].component_id == 0 and not found[600].kept


def test_dense_groups_are_dealt_in_parts(spark):
    rng = np.random.default_rng(9)
    group = rng.standard_normal(64) + 0.1 * rng.standard_normal((5000, 64))
    looser = rng.standard_normal(64) + 0.22 * rng.standard_normal((1000, 64))
    points = np.concatenate([group, looser, rng.standard_normal((6000, 64))])
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    forest = near_vectors.Forest(unit[rng.permutation(len(unit))[:8192]], len(unit))
    assert all(len(forest.leaves(unit, tree)[0]) < 3 * len(unit) for tree in range(near_vectors.TREES))

    table = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>")
    found = near_vectors.near_vectors(table).orderBy("vec_id").toPandas()
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert (found.n_links <= links).all() and found.n_links.sum() >= 0.99 * links.sum()
    assert (found.n_links[:5000] == links[:5000]).all() and (found.component_id[:5000] == 0).all()
