"""Chat-format text built from columns with ``concat``.

A turn is ``<|im_start|>{role}\\n{content}<|im_end|>``; the NER prompt puts the
record's input between a fixed instruction and a format hint.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from entiloom.functions.text import NULL_TEXT, col_

IM_START = "<|im_start|>"
IM_END = "<|im_end|>"
END_OF_TEXT = "<|endoftext|>"

# Fixed wording of the entity-recognition chat prompt.
NER_SYSTEM = "你是一个专业的中文命名实体识别助手。"
NER_USER_HEAD = "请识别以下文本中的实体：\n\n"
NER_USER_TAIL = "\n\n格式：{实体类型: 实体}"

# Fixed wording of the plain annotation prompt (single braces in the hint).
ANNOTATION_HEAD = (
    "请识别并标注以下中文文本中的命名实体（包括人名、地名、时间、组织名、公司名、产品名等）。\n\n文本：\n"
)
ANNOTATION_TAIL = "\n\n请按照以下格式标注：\n{实体类型: 实体文本}\n\n请直接输出标注结果："

DEFAULT_SYSTEM = "You are a helpful assistant."
TOOL_INTRO = "\n<tools>"
TOOL_OUTRO = "\n</tools>"


def ner_prompt(input_: str | Column = "input", system: str = NER_SYSTEM,
               user_head: str = NER_USER_HEAD, user_tail: str = NER_USER_TAIL,
               null_text: str = NULL_TEXT) -> Column:
    """Chat text up to and including the opened assistant turn."""
    return F.concat(
        F.lit(f"{IM_START}system\n{system}{IM_END}\n{IM_START}user\n{user_head}"),
        F.coalesce(col_(input_), F.lit(null_text)),
        F.lit(f"{user_tail}{IM_END}\n{IM_START}assistant\n"),
    )


def ner_training_text(input_: str | Column = "input", response: str | Column = "output",
                      **prompt_args) -> Column:
    """The prompt followed by the response and a closing end marker."""
    return F.concat(ner_prompt(input_, **prompt_args), F.coalesce(col_(response), F.lit(NULL_TEXT)),
                    F.lit(IM_END))


def annotation_prompt(input_: str | Column = "input", head: str = ANNOTATION_HEAD,
                      tail: str = ANNOTATION_TAIL, null_text: str = NULL_TEXT) -> Column:
    return F.concat(F.lit(head), F.coalesce(col_(input_), F.lit(null_text)), F.lit(tail))


def instruction_text(core: str | Column, input_: str | Column, response: str | Column,
                     null_text: str = NULL_TEXT) -> Column:
    """Three-section text: instruction, input and output headings."""
    return F.concat(
        F.lit("### 指令："), F.coalesce(col_(core), F.lit(null_text)),
        F.lit("\n\n### 输入："), F.coalesce(col_(input_), F.lit(null_text)),
        F.lit("\n\n### 输出："), F.coalesce(col_(response), F.lit(null_text)),
    )
