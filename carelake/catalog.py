"""Every job by name: ``{name: function(spark, base_dir) -> DataFrame}``.

Used by the command line (``python -m carelake``) to run a job by name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carelake.plans import (
    activity_jobs,
    extract_jobs,
    model_jobs,
    orders_jobs,
    packed_jobs,
    planning_jobs,
    privacy_jobs,
    registry_jobs,
    report_jobs,
    step_jobs,
    timeline_jobs,
)
from carelake.streaming import stream_jobs

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # packed encounters
    "has_answer": packed_jobs.has_answer,
    "has_concept": packed_jobs.has_concept,
    "decode_coded": packed_jobs.decode_coded,
    "extract_values": packed_jobs.extract_values,
    "decode_values": packed_jobs.decode_values,
    "unpack_observations": packed_jobs.unpack_observations,
    "pack_observations": packed_jobs.pack_observations,
    "get_values_sql_function": packed_jobs.get_values_sql_function,
    "cohort_keys": packed_jobs.cohort_keys,
    "malformed_packed_rows": packed_jobs.malformed_packed_rows,
    "unknown_concepts_in_packed": packed_jobs.unknown_concepts_in_packed,
    "flat_obs_latest_version": packed_jobs.flat_obs_latest_version,
    # the report
    "oncology_report": report_jobs.oncology_report,
    "oncology_report_batch_load": report_jobs.oncology_report_batch_load,
    "report_incremental_load": report_jobs.report_incremental_load,
    "codebook_rule_hits": report_jobs.codebook_rule_hits,
    "report_column_fill_rates": report_jobs.report_column_fill_rates,
    "codebook_shared_concepts": report_jobs.codebook_shared_concepts,
    "unmapped_answers": report_jobs.unmapped_answers,
    "report_version_changes": report_jobs.report_version_changes,
    "report_from_observations": report_jobs.report_from_observations,
    "report_vs_observations_reconciliation": report_jobs.report_vs_observations_reconciliation,
    "monthly_cancer_type_counts": report_jobs.monthly_cancer_type_counts,
    "patient_latest_cancer_profile": report_jobs.patient_latest_cancer_profile,
    # observation extract
    "observation_extract": extract_jobs.observation_extract,
    "general_oncology_extract": extract_jobs.general_oncology_extract,
    "type_cohort_extract": extract_jobs.type_cohort_extract,
    "lung_cancer_extract": extract_jobs.lung_cancer_extract,
    "incremental_observation_extract": extract_jobs.incremental_observation_extract,
    "source_query_scan": extract_jobs.source_query_scan,
    "dedupe_observations": extract_jobs.dedupe_observations,
    "observation_validation": extract_jobs.observation_validation,
    "orphan_observations": extract_jobs.orphan_observations,
    "encounters_without_observations": extract_jobs.encounters_without_observations,
    "obs_location_mismatch": extract_jobs.obs_location_mismatch,
    # activity and distributions
    "daily_encounter_counts": activity_jobs.daily_encounter_counts,
    "encounter_counts_rollup": activity_jobs.encounter_counts_rollup,
    "monthly_cohort_counts": activity_jobs.monthly_cohort_counts,
    "patient_encounter_counts": activity_jobs.patient_encounter_counts,
    "visit_consistency": activity_jobs.visit_consistency,
    "top_concepts_by_location": activity_jobs.top_concepts_by_location,
    "concept_cooccurrence": activity_jobs.concept_cooccurrence,
    "obs_per_encounter_stats": activity_jobs.obs_per_encounter_stats,
    "answer_distribution": activity_jobs.answer_distribution,
    "numeric_concept_stats": activity_jobs.numeric_concept_stats,
    "approx_numeric_percentiles": activity_jobs.approx_numeric_percentiles,
    "approx_distinct_patients_per_location": activity_jobs.approx_distinct_patients_per_location,
    "approx_hot_concepts": activity_jobs.approx_hot_concepts,
    "retired_concept_usage": activity_jobs.retired_concept_usage,
    "obs_late_arrivals": activity_jobs.obs_late_arrivals,
    "note_term_search": activity_jobs.note_term_search,
    # patient timelines
    "patient_visit_sequence": timeline_jobs.patient_visit_sequence,
    "care_episodes": timeline_jobs.care_episodes,
    "latest_numeric_per_patient": timeline_jobs.latest_numeric_per_patient,
    "weight_as_of_encounter": timeline_jobs.weight_as_of_encounter,
    "weight_change_between_visits": timeline_jobs.weight_change_between_visits,
    "return_to_clinic_adherence": timeline_jobs.return_to_clinic_adherence,
    "loss_to_follow_up": timeline_jobs.loss_to_follow_up,
    "orphan_observation_relink": timeline_jobs.orphan_observation_relink,
    # the cancer registry and care over time
    "cancer_registry_cases": registry_jobs.cancer_registry_cases,
    "treatment_pathways": registry_jobs.treatment_pathways,
    "treatment_delay": registry_jobs.treatment_delay,
    "follow_up_survival": registry_jobs.follow_up_survival,
    "drug_event_signals": registry_jobs.drug_event_signals,
    # planning
    "clinic_workload_forecast": planning_jobs.clinic_workload_forecast,
    "late_entry_nowcast": planning_jobs.late_entry_nowcast,
    # privacy
    "deidentified_research_extract": privacy_jobs.deidentified_research_extract,
    "patient_record_erasure": privacy_jobs.patient_record_erasure,
    # grouped observations
    "chemo_drug_orders": orders_jobs.chemo_drug_orders,
    "drug_dose_summary": orders_jobs.drug_dose_summary,
    "obs_group_roots": orders_jobs.obs_group_roots,
    # single steps of the report and extract jobs
    "cohort_by_encounter_type": step_jobs.cohort_by_encounter_type,
    "cohort_by_encounter_id": step_jobs.cohort_by_encounter_id,
    "obs_encounter_join": step_jobs.obs_encounter_join,
    "obs_projection": step_jobs.obs_projection,
    "drop_packed": step_jobs.drop_packed,
    "view_sql": step_jobs.view_sql,
    "sql_functions": step_jobs.sql_functions,
    "report_batch_load": step_jobs.report_batch_load,
    # streams
    "stream_obs_daily_counts": stream_jobs.stream_obs_daily_counts,
    "stream_dedupe_observations": stream_jobs.stream_dedupe_observations,
    "stream_observation_extract": stream_jobs.stream_observation_extract,
    "stream_oncology_report": stream_jobs.stream_oncology_report,
    "stream_appointment_book": stream_jobs.stream_appointment_book,
    # models
    "missed_visit_risk_model": model_jobs.missed_visit_risk_model,
    "numeric_value_anomaly_model": model_jobs.numeric_value_anomaly_model,
    "cancer_type_imputation_model": model_jobs.cancer_type_imputation_model,
}
