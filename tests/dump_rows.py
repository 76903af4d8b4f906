"""Small made-up dump rows with the dirt the real dump carries."""

from larder.schema import DUMP_SCHEMA, FEATURES

NAN = float("nan")


def dump_row(code, creator="c1", modified=1_600_000_000, updated=1_600_000_100, name="p", features=1.0, **extra):
    values = {f.name: None for f in DUMP_SCHEMA.fields}
    values.update(
        code=code,
        creator=creator,
        created_t=1_500_000_000,
        last_modified_t=modified,
        last_updated_t=updated,
        product_name=name,
        is_obsolete=False,
        last_image_t=1_700_000_000,
        serving_quantity=30.0,
        additives_n=2.0,
        nutriscore_score=5.0,
        nova_group=3.0,
        completeness=0.5,
    )
    for i, c in enumerate(FEATURES):
        values[c] = None if features is None else (features if not isinstance(features, list) else features[i])
    values.update(extra)
    return tuple(values[f.name] for f in DUMP_SCHEMA.fields)


def dump_frame(spark, rows):
    return spark.createDataFrame(rows, DUMP_SCHEMA)
