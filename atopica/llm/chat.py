"""Chat formatting: conversations as one training text each, with a loss mask and attachments.

A turn's content is an ordered list of typed parts. ``PartVisitor`` turns every part into text: image,
audio and document parts become one placeholder each, and their reference and the number of tokens that
the placeholder stands for are recorded. Neighbouring text parts are joined and then escaped together.

The template is ``<|im_start|>role, newline, content<|im_end|>, newline`` per turn. Text may itself
hold such control strings. ``escape`` adds a backslash inside every ``<|``, also where backslashes
already stand there, so no text can open a control string and ``unescape`` restores it exactly.

Odd input: null roles, texts and part lists count as empty; a null turn number sorts first; turns
that tie are ordered by role, then content, and repeated rows are all kept. A null conversation id is
one conversation. Further columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atopica.functions.numbers import bind

START, END = "<|im_start|>", "<|im_end|>\n"
PART = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _encode_role(role: Column) -> Column:
    """Role names stand on the header line, so line ends and ``<`` are written as %-codes."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def _decode_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


class PartVisitor:
    """What each kind of part becomes: its text in the output and the tokens it expands to.

    An image takes one token per started ``patch`` x ``patch`` square, audio ``audio_rate`` tokens per
    second, a document ``page_tokens`` per page; each takes one token at least. A part of any other
    kind is treated as text.
    """

    def __init__(self, patch: int = 28, audio_rate: float = 25.0, page_tokens: int = 1024):
        self.patch, self.audio_rate, self.page_tokens = patch, audio_rate, page_tokens

    def image(self, part: Column) -> Column:
        return F.ceil(part["width"] / self.patch) * F.ceil(part["height"] / self.patch)

    def audio(self, part: Column) -> Column:
        return F.ceil(part["seconds"] * self.audio_rate)

    def document(self, part: Column) -> Column:
        return part["pages"] * self.page_tokens

    def visit(self, part: Column) -> Column:
        """Struct of rendered text, kind, uri and tokens; kind is null for text."""
        text, kind, tokens = F.coalesce(part["text"], F.lit("")), F.lit(None), F.lit(0)
        for name in ("image", "audio", "document"):
            is_it = part["kind"] == name
            text = F.when(is_it, f"<|{name}|>").otherwise(text)
            kind = F.when(is_it, name).otherwise(kind)
            size = F.greatest(F.lit(1), F.coalesce(getattr(self, name)(part), F.lit(1))).cast("long")
            tokens = F.when(is_it, size).otherwise(tokens)
        return F.struct(
            text.alias("text"), kind.cast("string").alias("kind"), part["uri"].alias("uri"), tokens.cast("long").alias("tokens")
        )


def joined(seen: Column) -> Column:
    """The text of visited parts; each run of text between placeholders is escaped as a whole."""
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("run"))

    def add(text: Column, p: Column) -> Column:
        placed = F.struct(F.concat(text["done"], escape(text["run"]), p["text"]).alias("done"), F.lit("").alias("run"))
        return F.when(p["kind"].isNotNull(), placed).otherwise(F.struct(text["done"].alias("done"), F.concat(text["run"], p["text"]).alias("run")))

    return F.aggregate(seen, start, add, lambda text: F.concat(text["done"], escape(text["run"])))


def text_part(text: Column) -> Column:
    """The part list of a turn that is plain text."""
    fields = {"kind": F.lit("text"), "text": text}
    names = [f.split(":") for f in PART[len("struct<") : -1].split(",")]
    return F.array(F.struct(*[fields.get(n, F.lit(None)).cast(t).alias(n) for n, t in names]))


def format_conversations(turns: DataFrame, visitor: PartVisitor | None = None, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from turns of (conv_id, turn, role, parts).

    formatted: the whole text. loss_spans: start and length of every span to be trained on, in UTF-8
    bytes of ``formatted``, in order. attachments: per placeholder, in order, the turn's place in the
    conversation, kind, uri and tokens. placeholder_tokens: their sum.

    Offsets are running sums over the turns of a conversation; the window and the aggregate share one
    shuffle by conversation.
    """
    visitor = visitor or PartVisitor()
    seen = F.transform(F.coalesce(F.col("parts"), F.array().cast(f"array<{PART}>")), visitor.visit)
    shown = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), seen.alias("seen")
    ).select(
        "conv_id", "turn", "role",
        F.concat(F.lit(START), _encode_role(F.col("role")), F.lit("\n")).alias("head"),
        joined(F.col("seen")).alias("body"),
        F.filter("seen", lambda p: p["kind"].isNotNull()).alias("files"),
    )
    before = f"partition by conv_id order by turn, role, body, files rows between unbounded preceding and current row"
    size = f"octet_length(head) + octet_length(body) + {len(END)}"
    placed = shown.withColumns(
        {"at": F.expr(f"sum({size}) over ({before}) - ({size})"), "place": F.expr(f"count(*) over ({before}) - 1")}
    )
    return placed.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("at", F.concat("head", "body", F.lit(END)).alias("text")))),
                lambda t: t["text"],
            ),
            "",
        ).alias("formatted"),
        F.sort_array(
            F.collect_list(
                F.when(
                    F.col("role") == trained_role,
                    F.struct((F.col("at") + F.octet_length("head")).alias("start"), F.octet_length("body").alias("length")),
                )
            )
        ).alias("loss_spans"),
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.when(F.size("files") > 0, F.struct("place", "files")))),
                lambda t: F.transform(
                    t["files"],
                    lambda p: F.struct(t["place"].alias("place"), p["kind"].alias("kind"), p["uri"].alias("uri"), p["tokens"].alias("tokens")),
                ),
            )
        ).alias("attachments"),
    ).withColumn("placeholder_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, p: n + p["tokens"]))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, texts unescaped."""

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substr(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(END))
        return F.struct(_decode_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != ""), turn)


def read_loss(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, unescaped, in order."""

    def cut(data: Column) -> Column:
        return F.transform(
            spans, lambda s: unescape(F.decode(F.substr(data, (s["start"] + 1).cast("int"), s["length"].cast("int")), "UTF-8"))
        )

    return bind(F.encode(formatted, "UTF-8"), cut)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation of text turns: sizes and digests of what its formatted text holds.

    turns_sha256 covers role and text of every turn, loss_sha256 the text under the loss mask; both are
    read back from the formatted text.
    """
    made = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    all_turns = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.withColumn("loss", F.array_join(read_loss(F.col("formatted"), F.col("loss_spans")), "")).select(
        "conv_id", "n_turns",
        F.sha2(all_turns, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/conversations.parquet")
