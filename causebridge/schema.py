"""Column names, table schemas and special code values.

Stored columns keep their Spanish names because analysts depend on them: ``glosa`` is a label,
``codigo_tallo`` a stem code, ``capitulo`` a chapter and ``quiebre_serie`` a series break.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from causebridge.errors import MissingInputError

RECORD_ID = "registro_id"
FORM = "formulario_id"
FACILITY = "establecimiento"
FACILITY_TYPE = "tipo_establecimiento"
ZONE = "zona"
CARE_DATE = "fecha"
LABEL = "glosa_causa"
COUNT = "total"
AGE_BANDS = ("edad_0", "edad_1_4", "edad_5_14", "edad_15_64", "edad_65_mas")
ARRIVAL = "recibido_en"

KEY = "glosa_norm"
CODE = "codigo_tallo_cie11"
CLINICAL_GROUP = "grupo_epidemiologico"
MANAGEMENT_GROUP = "grupo_gestion_red"
PRECISION = "precision_semantica"
BREAK_RISK = "riesgo_quiebre_serie"
CHAPTER_NAME = "nombre_capitulo"
CODE_TITLE = "descripcion_cie11"

STEM_CODE = "codigo_tallo"
CHAPTER = "capitulo"

# Pseudo-code for administrative lines; it is not part of ICD-11.
ADMINISTRATIVE_CODE = "OP00"
# Chapter numbers that subtotal entries use in place of a stem code.
SUBTOTAL_CHAPTERS = ("06", "11", "12", "21", "22")
# Influenza and stroke, which change chapter between ICD-10 and ICD-11.
SERIES_BREAK_CODES = ("1E32", "8B20")
# Values of the precision column, from most to least precise.
EXACT = "Exacta"
AGGREGATED = "Agregada"
PROXY = "Proxy"
# Values of the break-risk column.
HIGH_RISK, LOW_RISK = "Alto", "Bajo"
# Placeholder chapter name for codes with no chapter in the classification.
NO_CHAPTER = "-"

_TEXT = StringType()
_FLAG = BooleanType()
_INT = IntegerType()
_LONG = LongType()
_TIMESTAMP = TimestampType()


def _fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in column_types.items()]


RECORD_SCHEMA = StructType(
    _fields(
        registro_id=_LONG,
        formulario_id=_LONG,
        establecimiento=_LONG,
        tipo_establecimiento=_TEXT,
        zona=_TEXT,
        fecha=DateType(),
        glosa_causa=_TEXT,
        total=_LONG,
        **dict.fromkeys(AGE_BANDS, _INT),
        recibido_en=_TIMESTAMP,
    )
)
CORRECTION_SCHEMA = StructType(
    _fields(correccion_id=_LONG, corregido_en=_TIMESTAMP, accion=_TEXT)
    + RECORD_SCHEMA.fields
)
DICTIONARY_SCHEMA = StructType(
    _fields(
        orden=_LONG,
        glosa_original=_TEXT,
        codigo_tallo_cie11=_TEXT,
        grupo_epidemiologico=_TEXT,
        grupo_gestion_red=_TEXT,
        es_total=_FLAG,
        es_residual=_FLAG,
    )
)
EDIT_SCHEMA = StructType(
    _fields(edicion_id=_LONG, editado_en=_TIMESTAMP, accion=_TEXT)
    + DICTIONARY_SCHEMA.fields
)
REVIEW_SCHEMA = StructType(
    _fields(
        revision_id=_LONG,
        glosa_causa=_TEXT,
        codigo_asignado=_TEXT,
        revisor_id=_LONG,
        revisado_en=_TIMESTAMP,
    )
)
SHEET_SCHEMA = StructType(
    _fields(
        row_no=_LONG,
        code=_TEXT,
        title=_TEXT,
        class_kind=_TEXT,
        chapter_no=_TEXT,
        depth_in_kind=_INT,
        is_leaf=_TEXT,
        is_residual=_TEXT,
        release_uri=_TEXT,
        foundation_uri=_TEXT,
    )
)
WORKBOOK_SCHEMA = StructType(
    _fields(
        workbook_id=_LONG,
        file_name=_TEXT,
        published_at=_TIMESTAMP,
        content=BinaryType(),
    )
)

# Maps the worksheet headers of an ICD-11 linearization export to SHEET_SCHEMA columns.
SHEET_HEADERS = {
    "Code": "code",
    "Title": "title",
    "ClassKind": "class_kind",
    "ChapterNo": "chapter_no",
    "DepthInKind": "depth_in_kind",
    "isLeaf": "is_leaf",
    "IsResidual": "is_residual",
    "Linearization (release) URI": "release_uri",
    "Foundation URI": "foundation_uri",
}

MASTER_COLUMNS = (
    STEM_CODE,
    "descripcion",
    CHAPTER,
    CHAPTER_NAME,
    "profundidad",
    "es_hoja",
    "es_residual",
    "uri_mms",
    "uri_foundation",
)
# Columns that a dictionary entry maps its label to.
ENTRY_MAPPING_COLUMNS = (
    CODE,
    CLINICAL_GROUP,
    MANAGEMENT_GROUP,
    "es_total",
    "es_residual",
)
# Columns added to every record during curation.
ATTRIBUTES = (
    "glosa_original",
    *ENTRY_MAPPING_COLUMNS,
    PRECISION,
    BREAK_RISK,
    CHAPTER_NAME,
    CODE_TITLE,
)
RESOLVER_COLUMNS = (KEY, *ATTRIBUTES)


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source_name: str
) -> DataFrame:
    """Return ``df``, or raise ``MissingInputError`` listing every missing required column."""
    actual_columns = {name.lower() for name in df.columns}
    missing = [name for name in required_columns if name.lower() not in actual_columns]
    if missing:
        raise MissingInputError(
            f"{source_name} lacks required columns: {', '.join(missing)}"
        )
    return df
