"""Extract the visible text of list items from stored HTML."""

import html
import json
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

_INVISIBLE = r"(?is)<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z)"
_TAG_REST = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+(?:>|\z)"""
_TAG = rf"<[/!?]?[A-Za-z]{_TAG_REST}"
_ITEM_END = r"(?:/?li|/ul|/ol|/menu)[\s/>]"
_LIST_ITEM = rf"(?i)<li(?=[\s/>]){_TAG_REST}((?:[^<]++|<(?!{_ITEM_END}))*+)"
_ENTITY = r"\A&(#[0-9]{1,7}+;?|#[xX][0-9A-Fa-f]{1,6}+;?|[A-Za-z][A-Za-z0-9]*+;?)"


def _build_entity_map() -> Column:
    """Build a map from entity name to decoded text. Spark map lookups are linear, so common entities come first."""
    common = {f"{name};": html5[f"{name};"] for name in name2codepoint}
    # Browsers decode these control codes as Windows-1252, e.g. &#146; as an apostrophe.
    legacy = {f"#{code};": html.unescape(f"&#{code};") for code in range(0x80, 0xA0)}
    return F.from_json(
        F.lit(json.dumps(common | legacy | html5)), "map<string, string>"
    )


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode a numeric entity such as ``#233;`` or ``#xE9;``. Invalid code points become U+FFFD."""
    digits = F.btrim(entity, F.lit("#xX;"))
    hex_digits = F.when(entity.rlike("#[xX]"), digits).otherwise(
        F.hex(digits.try_cast("bigint"))
    )
    code_point = F.conv(hex_digits, 16, 10).try_cast("bigint")
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    character = F.decode(F.unhex(F.lpad(hex_digits, 8, "0")), "UTF-32")
    return F.when(is_valid, character).otherwise("\N{REPLACEMENT CHARACTER}")


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities in a single pass. Unknown names are left unchanged."""
    entity_map = _build_entity_map()

    def decode_leading_entity(segment: Column) -> Column:
        entity = F.regexp_extract(segment, _ENTITY, 1)
        mapped = F.when(entity != "", F.try_element_at(entity_map, entity))
        character = F.coalesce(
            mapped, F.when(entity.startswith("#"), _decode_numeric_entity(entity))
        )
        return F.coalesce(
            F.concat(character, F.regexp_replace(segment, _ENTITY, "")), segment
        )

    decoded = F.array_join(
        F.transform(F.split(text, "(?=&)"), decode_leading_entity), ""
    )
    return F.when(text.contains("&"), decoded).otherwise(text)


def list_item_texts(page: Column | str) -> Column:
    """Return the text of each ``<li>`` in document order, with tags stripped and whitespace collapsed.

    Scripts, styles and comments are ignored. An unclosed item ends at the start of the next item,
    or at the end of its list or page.
    """
    items = F.regexp_extract_all(
        F.regexp_replace(page, _INVISIBLE, ""), F.lit(_LIST_ITEM), 1
    )
    without_tags = F.transform(
        items,
        lambda item: F.when(
            item.contains("<"), F.regexp_replace(item, _TAG, "")
        ).otherwise(item),
    )
    decoded = F.transform(without_tags, decode_entities)
    return F.transform(decoded, lambda item: F.regexp_replace(item, r"(?U)\s+", " "))
