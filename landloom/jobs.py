"""Registry of batch jobs that can be run by name from the command line."""

from landloom.learning import applications, place_matcher, work_areas
from landloom.plans import downloads
from landloom.plans.geocoding import cascade, described, gazetteer, texts
from landloom.plans.mapping import claims, districts, points, proximity, upkeep
from landloom.plans.permits import dashboard, estimates, locations, quality, workload
from landloom.plans.warehouse import audit_reports, changes, extracts, ingest, nightly

JOBS = {
    job.__name__: job
    for job in (
        audit_reports.replication_freshness,
        audit_reports.audit_failure_streaks,
        audit_reports.audit_missing_runs,
        changes.incremental_upsert,
        changes.high_water_mark_extract,
        changes.tenure_history,
        changes.snapshot_diff,
        extracts.custom_sql_scan,
        extracts.geometry_scan,
        ingest.manifest_scan,
        ingest.json_records_scan,
        ingest.layer_scan,
        ingest.ingest_wkt,
        nightly.replication_plan,
        nightly.replicate_geometry,
        nightly.replicate_audited,
        nightly.nightly_dashboard_refresh,
        locations.permit_locations,
        locations.permit_shapes,
        locations.permit_place_names,
        locations.location_pattern_matches,
        dashboard.permit_map_pins,
        dashboard.location_coverage,
        dashboard.region_disagreement,
        dashboard.permit_region_rollup,
        dashboard.permit_map_tiles,
        estimates.approx_distinct_permits,
        estimates.approx_processing_quantiles,
        estimates.approx_frequent_locations,
        quality.permit_validation,
        quality.source_column_profile,
        quality.shape_link_check,
        workload.permit_processing_times,
        workload.permit_backlog_monthly,
        workload.project_overview,
        workload.linked_permit_cases,
        cascade.geocode_cascade,
        downloads.geocode_exported_files,
        cascade.geocode_exact,
        cascade.geocode_leftovers,
        cascade.geocode_fuzzy,
        cascade.best_fuzzy_match,
        cascade.extract_parcel_id,
        cascade.geocode_parcel,
        cascade.geocode_unmatched,
        cascade.authorization_locations,
        described.geocode_described_locations,
        gazetteer.place_lookup,
        gazetteer.parcel_first,
        gazetteer.place_name_variants,
        gazetteer.ambiguous_place_names,
        texts.score_name_pairs,
        texts.approx_wide_fuzzy_match,
        texts.place_mentions,
        texts.geocode_by_declared_region,
        points.feature_points_by_region,
        points.road_points_by_region,
        points.export_point_layers,
        points.feature_centroids,
        points.surface_points,
        points.representative_points,
        points.reproject_points,
        claims.harvest_overlaps,
        claims.harvest_parcel_conflicts,
        claims.dissolve_harvest_authorities,
        claims.harvest_openings,
        districts.shapes_in_districts,
        districts.straddling_shapes,
        districts.harvest_area_by_district,
        districts.road_length_by_district,
        proximity.nearest_place,
        proximity.nearest_road,
        proximity.road_networks,
        proximity.harvest_hotspots,
        upkeep.geometry_validity_report,
        upkeep.repair_invalid_shapes,
        upkeep.feature_measure_check,
        upkeep.simplify_shapes,
        applications.predict_decision_days,
        applications.predict_rejection,
        applications.impute_declared_region,
        place_matcher.learned_place_matcher,
        work_areas.cluster_work_areas,
    )
}
