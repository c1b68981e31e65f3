"""Chat formatting of conversations whose messages hold text, images, audio and documents.

A visitor turns each typed part of a message into text: a text part into itself, an attachment into
a placeholder such as ``<|image|>``. Placeholders keep the order of the parts; beside the formatted
text, every attachment's reference and the number of tokens it expands to are recorded in the same
order. Turns are marked by control strings, and control strings inside texts are escaped so that
the original turns can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN, SAYS, DONE = "<|turn|>", "<|says|>", "<|done|>"
TRAINED_ROLE = "assistant"

ATTACHED_FIELDS = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
PART_TYPE = f"struct<kind: string, text: string, {', '.join(f'{n}: {t}' for n, t in ATTACHED_FIELDS.items())}>"
ATTACHMENT_TYPE = "struct<kind: string, ref: string, n_tokens: bigint>"


def escape(text: Column) -> Column:
    """Put a backslash before each backslash and before each ``|`` that could open a control
    string: one after ``<`` or at the start, where the text before may end in ``<``."""
    return F.regexp_replace(text, r"\\|(?<=<)\||^\|", r"\\$0")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"\\([\\|])", "$1")


class PartVisitor:
    """What each kind of part becomes; subclass it for another model's token counts.

    A method named after a kind returns the number of tokens of such an attachment as a column.
    Kinds without a method count as text.
    """

    attachments = ("image", "audio", "document")
    patch_pixels, frames_per_second, tokens_per_page = 28, 25, 1024

    def image(self, part: Column) -> Column:
        """One token for each square patch of the image, the last row and column included."""
        return F.ceil(part["width"] / self.patch_pixels) * F.ceil(part["height"] / self.patch_pixels)

    def audio(self, part: Column) -> Column:
        return F.ceil(part["seconds"] * self.frames_per_second)

    def document(self, part: Column) -> Column:
        return part["pages"] * self.tokens_per_page

    def visit(self, part: Column) -> Column:
        """A part as (body, attachment); the attachment is NULL for text."""
        body = escape(F.coalesce(part["text"], F.lit("")))
        attachment = F.lit(None).cast(ATTACHMENT_TYPE)
        for kind in self.attachments:
            is_kind = F.coalesce(part["kind"] == kind, F.lit(False))
            tokens = F.coalesce(getattr(self, kind)(part).cast("bigint"), F.lit(0))
            body = F.when(is_kind, F.lit(f"<|{kind}|>")).otherwise(body)
            attachment = F.when(is_kind, F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"),
                                                  tokens.alias("n_tokens"))).otherwise(attachment)
        return F.struct(body.alias("body"), attachment.alias("attachment"))


def text_parts(text: str | Column) -> Column:
    """A plain text message as a list of one text part."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"))
                   .cast("struct<kind: string, text: string>"))


def format_conversations(messages: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """One row for each conv_id of ``messages`` (conv_id, turn, role, parts).

    Returns conv_id, formatted (all turns in order), attachments (kind, ref and n_tokens, in the
    order of their placeholders), n_tokens_attached, and loss_spans: the start and length, in code
    points of ``formatted``, of everything the trained role says. ``parts`` is an array of
    ``PART_TYPE``, or of its first two fields. NULL roles, parts and texts count as empty; rows of
    the same turn, repeated ones too, follow one another by role and text. A NULL conv_id is a
    conversation of its own. Other columns are ignored.
    """
    visitor = visitor or PartVisitor()
    parts = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), "parts")
    given = messages.schema["parts"].dataType.elementType.names

    def visit(part: Column) -> Column:
        for name, kind in ATTACHED_FIELDS.items():
            if name not in given:
                part = part.withField(name, F.lit(None).cast(kind))
        return visitor.visit(part)

    visited = F.transform("parts", visit)
    turns = parts.withColumn("visited", F.coalesce(visited, F.array())).select(
        "conv_id", "turn", "role", F.array_join(F.col("visited.body"), "").alias("body"),
        F.filter("visited.attachment", lambda a: a.isNotNull()).alias("attachments"))
    turns = turns.withColumn("opening", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS)))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    length = F.length("opening") + F.length("body") + len(DONE)
    turns = turns.withColumns({
        "place": F.row_number().over(in_order),
        "end": F.sum(length.cast("bigint")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))})
    said = F.when(F.col("role") == TRAINED_ROLE, F.struct(
        (F.col("end") - len(DONE) - F.length("body")).alias("start"),
        F.length("body").cast("bigint").alias("length")))
    turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "place", F.concat("opening", "body", F.lit(DONE)).alias("text"), "attachments",
        said.alias("said")))).alias("turns"))
    return turns.select(
        "conv_id", F.array_join(F.col("turns.text"), "").alias("formatted"),
        F.flatten(F.col("turns.attachments")).alias("attachments"),
        F.filter(F.col("turns.said"), lambda s: s.isNotNull()).alias("loss_spans"),
    ).withColumn("n_tokens_attached", F.aggregate("attachments", F.lit(0).cast("bigint"),
                                                  lambda n, a: n + a["n_tokens"]))


def read_turns(formatted: str | Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), with escapes undone.

    Placeholders stay in the texts.
    """
    pieces = F.filter(F.split(formatted, r"<\|turn\|>"), lambda piece, i: i > 0)

    def turn(piece: Column) -> Column:
        body = F.substring_index(piece, SAYS, -1)
        return F.struct(unescape(F.substring_index(piece, SAYS, 1)).alias("role"),
                        unescape(F.substring_index(body, DONE, 1)).alias("text"))

    return F.transform(pieces, turn)


def with_trained_text(chats: DataFrame, name: str = "trained_text") -> DataFrame:
    """Add the text under the loss mask of ``format_conversations``, with escapes undone.

    The spans are cut out of the text's UTF-32 form, where each code point has four bytes, so a
    conversation of many turns is read in one pass.
    """
    wide = chats.withColumn("__wide", F.encode("formatted", "UTF-32"))
    # A letter goes first, for a decoder takes a first U+FEFF for a byte order mark.
    cut = F.expr("""transform(loss_spans, s -> substring(decode(concat(X'00000078',
        substring(__wide, cast(4 * s.start + 1 as int), cast(4 * s.length as int))), 'UTF-32'), 2))""")
    return wide.withColumn(name, F.array_join(F.transform(cut, unescape), "")).drop("__wide")


def read_back(chats: DataFrame) -> DataFrame:
    """What each formatted conversation holds: turns and trained text as counts and digests.

    turns_sha256 covers role, line feed, text and line feed of every turn; loss_chars and
    loss_sha256 cover the text under the loss mask.
    """
    chats = with_trained_text(chats).withColumn("turns", read_turns("formatted"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("trained_text").cast("bigint").alias("loss_chars"),
        F.sha2("trained_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "n_tokens_attached")
