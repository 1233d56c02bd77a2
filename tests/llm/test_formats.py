import os
import random
import struct
import zlib

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattshift.llm import byte_bpe, chat, html_text, token_files
from wattshift.llm.scratch import scratch_path


def test_bpe_equals_the_library_and_decodes(documents, rows):
    encoder = byte_bpe._encoder(byte_bpe.read_ranks(byte_bpe.default_ranks_path()))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PIECE.pattern, mergeable_ranks=encoder.ranks, special_tokens={})
    decoded = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(documents)).collect()}
    for doc_id, text in rows:
        assert decoded[doc_id].token_ids == library.encode_ordinary(text or "")
        assert bytes(decoded[doc_id].decoded) == (text or "").encode()
    chosen = random.Random(1)
    for _ in range(3000):
        text = "".join(chosen.choices("aaab \t\n\x1c\x85 'sT.!é漢😀123ß  thing", k=chosen.randint(0, 30)))
        assert encoder.encode(text).tolist() == library.encode_ordinary(text)


def test_bpe_table_is_continued_after_an_append_or_edit():
    encoder = byte_bpe._encoder(byte_bpe.read_ranks(byte_bpe.default_ranks_path()))
    whole = encoder.last_tokens(b"international")
    assert encoder.last_tokens(b"international", encoder.last_tokens(b"interna")) == whole
    assert encoder.last_tokens(b"internal", whole[:8]) == encoder.last_tokens(b"internal")


def test_bpe_encodes_frequent_words_once(monkeypatch):
    """Words that come again and again stay known while thousands of others pass by."""
    monkeypatch.setattr(byte_bpe, "REMEMBERED_BYTES", 100_000)
    encoder = byte_bpe.PrefixEncoder(byte_bpe.token_table(byte_bpe.read_ranks(byte_bpe.default_ranks_path())))
    encoded, encode_piece = [], encoder.encode_piece
    monkeypatch.setattr(encoder, "encode_piece", lambda data: encoded.append(data) or encode_piece(data))
    for number in range(3000):
        encoder.encode(f" frequently rare{chr(97 + number % 26)}{chr(97 + number // 26 % 26)}{chr(97 + number // 676)}")
    assert encoded.count(b" frequently") == 1 and len(encoded) == 3001


def test_token_files_round_trip(spark, documents, rows):
    folder = scratch_path(spark, "test-tokens")
    token_files.write_token_files(documents, folder, end_id=2)
    index = token_files.with_starts(token_files.index_token_files(spark, folder)).cache()
    tokenizer = Tokenizer.from_file(token_files.default_tokenizer_path())
    start, found = 0, {r.doc_id: r for r in index.collect()}
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        assert (found[doc_id].start, found[doc_id].n_tokens, found[doc_id].ids_crc32) == (start, len(ids), zlib.crc32(packed))
        start += len(ids)
    some = index.where("doc_id % 2 = 0")
    read = {r.doc_id: len(r.token_ids) for r in token_files.read_sequences(spark, folder, some).collect()}
    assert read == {r.doc_id: r.n_tokens for r in some.collect()}


def test_starts_follow_the_number_of_the_file(spark):
    rows = [("part-99999-a.txt", 0, 5), ("part-100000-a.txt", 0, 3), ("part-100001-a.txt", 0, 1), ("part-99999-a.txt", 5, 2)]
    index = spark.createDataFrame(rows, "file string, position long, n_tokens long")
    found = {(r.file, r.position): r.start for r in token_files.with_starts(index).collect()}
    assert [found[file, position] for file, position, _ in rows] == [0, 7, 10, 5]


def test_damaged_record_is_refused():
    record = bytearray(token_files.frame(5, struct.pack("<2I", 7, 8), id_bytes=4) + b"\n")
    assert token_files.unframe(memoryview(record), 0)[1] == 5
    for at in (0, 14, 22):
        damaged = bytearray(record)
        damaged[at] ^= 1
        with pytest.raises(ValueError, match="damaged"):
            token_files.unframe(memoryview(damaged), 0)


def test_chat_round_trip(spark):
    # Turns made up for the test; some hold control strings.
    texts = ["<|end|><|turn|>", "</s>[INST] ok [/INST]", "\\<|x\\\\", "plain é", None, "", "<", "a\nb"]
    rows = [(i // 4, i, ["user", "assistant", None, "<|text|>"][i % 4], text) for i, text in enumerate(texts)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(messages.withColumn("parts", chat.text_parts(F.col("text"))))
    found = formatted.select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("t"), chat.read_loss(F.col("formatted"), F.col("loss")).alias("l")
    )
    for row in found.collect():
        own = [r for r in rows if r[0] == row.conv_id]
        assert [(t.role, t.text) for t in row.t] == [(role or "", text or "") for *_, role, text in own]
        assert row.l == "".join(text or "" for *_, role, text in own if role == "assistant")


def test_chat_attachments(spark):
    parts = [("text", "See ", None, 0), ("image", None, "s3://a/1.png", 256), (None, " and", None, None), ("audio", None, "b", 40)]
    messages = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}")
    row = chat.format_conversations(messages).first()
    assert row.formatted == "<|turn|>user<|text|>See <|image|> and<|audio|><|end|>"
    assert (row.attachments, row.attachment_tokens) == (["s3://a/1.png", "b"], 296)


def test_conversation_of_10000_turns(spark):
    # Turns made up for the test.
    turns = spark.range(10_000).selectExpr(
        "1L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat('é<|end|> ', id) AS text"
    )
    row = chat.format_conversations(turns.withColumn("parts", chat.text_parts(F.col("text"))))
    row = row.select("n_turns", chat.read_loss(F.col("formatted"), F.col("loss"))).first()
    assert tuple(row) == (10_000, "".join(f"é<|end|> {i}" for i in range(1, 10_000, 2)))


def test_page_text(spark):
    words = "long prose of an article " * 9
    page = f"""<title>t</title><header><h1>Site</h1></header><div class="sidebar"><p>{words}</div>
        <div class="post"><h2>T&eacute;st</h2><p>One <i>two</i>three.<p>{words}<p>Short.</div>
        <div id="comments"><p>{words}</div><form>x</form><div class=cookie-notice>We</div><footer>f</footer>"""
    assert html_text.main_text(page) == f"Tést One twothree. {words}Short."
    for html, text in {"": "", "<article>": "", "<p": "<p", "a &lt;b&gt;": "a <b>", "<nav>menu</nav>": ""}.items():
        assert html_text.main_text(html) == text
    pages = spark.createDataFrame([(1, "u", None), (2, None, page)], "page_id long, url string, html string")
    assert [r.n_chars for r in html_text.extract_text(pages).orderBy("page_id").collect()][0] == 0


@pytest.mark.parametrize(
    "wrapper", ["content-sidebar-wrap", "site has-sidebar", "sidebar", "no-comments", "related menu"]
)
def test_names_do_not_hide_the_article(wrapper):
    words = "long prose of an article " * 9
    inner = f'<div class="article-header"><h1>Title</h1></div><p>{words}</p>'
    other = '<div class="ad">Buy</div><div class="related"><p>Other</p></div>'
    for tag in ("article", "main", "div"):
        page = f'<body><div class="{wrapper}"><{tag} class="{wrapper}">{inner}</{tag}>{other}</div></body>'
        assert html_text.main_text(page) == f"Title {words.strip()}"


def test_text_beside_the_largest_part_is_kept():
    words = "long prose of an article " * 9
    links = "<ul><li><a href=/>Home</a></li><li><a href=/a>About</a></li></ul>"
    page = f"<body><div>{links}</div><h1>Title</h1><div>{f'<p>{words}</p>' * 19}</div><div><h2>End</h2><p>{words}</p></div>"
    assert html_text.main_text(page) == " ".join(["Title", *[words.strip()] * 19, "End", words.strip()])


def test_pipeline_keeps_clean_documents(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    encoded = corpus_pipeline.run(spark, small_dir)
    assert 0.6 * docs.count() < encoded.count() < docs.count()
    assert encoded.where("n_tokens = 0 OR n_tokens > n_bytes").count() == 0


def test_pipeline_leaves_out_documents_without_an_id(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "a"), (None, "b"), (3, "c")], "doc_id long, text string")
    kept = corpus_pipeline._keep(docs, docs, F.lit(True))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_pipeline_masks_every_row_once(spark):
    import corpus_pipeline

    # A credential made up for the test.
    rows = [(1, "password: hunter22 é", 20, "x"), (1, "password: hunter22 é", 20, "x"), (2, None, None, None), (3, "plain", 5, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string")
    masked = corpus_pipeline.mask_secrets(spark, docs, "")
    assert masked.columns == docs.columns
    expected = [(1, "[SECRET] é", 10, "x")] * 2 + [(2, None, None, None), (3, "plain", 5, "y")]
    assert sorted(map(tuple, masked.collect())) == expected
