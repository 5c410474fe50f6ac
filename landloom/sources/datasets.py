"""Schemas and readers for the input tables in a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "permits": """
        ministry string, business_area string, source_system_acronym string, permit_id string,
        authorization_type string, cutting_permit_id string, harvest_auth_status string,
        authorization_id bigint, auth_status string, status_date date, issue_date date,
        current_expiry_date_calc date, location string, harvest_area double, received_date date,
        app_decision_date date, app_issuance_date date, project_name string,
        project_description string, property_subclass string, project_location string,
        project_id bigint, accepted_date date, rejected_date date, adjudication_date date,
        permit_status string, map_feature_id bigint, road_section_id string,
        road_section_status string, organization_unit_name string, nrsos_smart_form_id string,
        update_date date, ats_region_name string, hva_skey bigint, road_section_guid binary, age int""",
    "authorizations": """
        record_ord bigint, authorization_id bigint, project_location string, project_id bigint,
        authorization_type string, ats_region_name string, received_date date""",
    "tenure_changes": """
        change_id bigint, hva_skey bigint, harvest_auth_status string, harvest_area double,
        location string, expiry_date date, update_timestamp timestamp_ntz, extracted_at timestamp_ntz""",
    "harvest_shapes": """
        src_ord bigint, hva_skey bigint, map_feature_id bigint, feature_area decimal(38,10),
        feature_perimeter decimal(38,10), geometry string""",
    "road_shapes": "src_ord bigint, road_section_guid string, geometry string",
    "parcels": "src_ord bigint, pid bigint, shape string",
    "place_names": "src_ord bigint, geographical_name string, latitude double, longitude double",
    "boundaries": "src_ord bigint, layer string, region_name string, district_name string, geometry string",
    "export_files": "file_id bigint, dataset string, body string",
    "manifests": "manifest_name string, body string",
    "replication_control": """
        application_name string, source_schema_name string, source_table_name string,
        target_schema_name string, target_table_name string, truncate_flag string, cdc_flag string,
        full_inc_flag string, cdc_column string, replication_order int, customsql_ind string,
        customsql_query string, active_ind string""",
    "replication_audit": """
        table_name string, application_name string, process string, status string, batch_run_date date""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_layers(spark: SparkSession, data_dir: str, *table_names: str) -> DataFrame:
    """Union spatial tables into the columns ``source_table``, ``src_ord`` and ``geometry`` (WKT)."""
    layers = {
        name: read_table(spark, data_dir, name).withColumnRenamed("shape", "geometry")
        for name in table_names
    }
    labelled_dfs = (
        df.selectExpr(f"'{name}' AS source_table", "src_ord", "geometry")
        for name, df in layers.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
