"""Explicit schemas for all inputs, in field order. Schemas are never inferred. `not null` marks a required field."""

TEXT_LINES_SCHEMA = "file_name string, line_no bigint, line string"
FILE_LINES_SCHEMA = "folder string, file_name string, line_no bigint, line string"

SUPERSTORE_SCHEMA = """
    row_id bigint, order_id string, order_date date, ship_date date, ship_mode string, customer_id string,
    customer_name string, segment string, country string, city string, state string, postal_code string,
    region string, product_id string, category string, sub_category string, product_name string,
    sales decimal(18,4), quantity decimal(18,4), discount decimal(18,4), profit decimal(18,4)"""
CUSTOMERS_SCHEMA = """
    c_custkey bigint not null, c_name string, c_address string, c_nationkey int, c_phone string,
    c_acctbal decimal(18,2), c_mktsegment string, c_comment string"""
ORDERS_SCHEMA = """
    o_orderkey bigint not null, o_custkey bigint not null, o_orderstatus string, o_totalprice decimal(18,2),
    o_orderdate date, o_orderpriority string, o_clerk string, o_shippriority int, o_comment string"""

PASSAGES_SCHEMA = "stop_name string, line bigint, mode string, departure_ts timestamp_ntz, journey_id bigint, direction int"
TAXI_TRIPS_SCHEMA = """
    pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, passenger_count int, trip_distance decimal(18,2),
    pickup_zone bigint, dropoff_zone bigint, payment_type int, fare_amount decimal(18,2), tip_amount decimal(18,2)"""
TAXI_ZONES_SCHEMA = "zone_id bigint, zone_name string, district string, latitude double, longitude double"

TABLE_SCHEMAS = {
    "text_lines": TEXT_LINES_SCHEMA,
    "file_lines": FILE_LINES_SCHEMA,
    "export_lines": FILE_LINES_SCHEMA,
    "superstore": SUPERSTORE_SCHEMA,
    "passages": PASSAGES_SCHEMA,
    "taxi_trips": TAXI_TRIPS_SCHEMA,
    "taxi_zones": TAXI_ZONES_SCHEMA,
}

# The sixteen cloud warehouse exports: four fact tables, one bridge table and eleven dimension tables.
WAREHOUSE_SCHEMAS = {
    "facturation": """
        id_utilisateur bigint, id_service bigint, id_localisation bigint, id_date bigint, id_mode_facturation bigint,
        total_brut decimal(18,2), total_taxe decimal(18,2), remise decimal(18,2), total_net decimal(18,2),
        quantite_consommee decimal(18,3), prix_unitaire decimal(18,4)""",
    "actifs": """
        id_service bigint, id_localisation bigint, id_ressource bigint, id_date bigint, cout_total decimal(18,2),
        cout_electricite decimal(18,2), cout_maintenance decimal(18,2), cout_materiel decimal(18,2),
        cout_personnel decimal(18,2), cout_theorique_max decimal(18,2)""",
    "incident": """
        id_incident bigint, id_utilisateur_responsable bigint, id_agent bigint, id_localisation bigint,
        id_ressource bigint, id_date bigint, id_heure bigint, id_statut bigint, cout_agent decimal(18,2),
        cout_remboursement_estime decimal(18,2), cout_client_estime decimal(18,2), nb_utilisateurs_impactes int""",
    "monitoring": """
        id_utilisateur bigint, id_ressource bigint, id_processus bigint, id_service bigint, id_date bigint,
        id_heure bigint, cpu_utilisation int, gpu_utilisation int, rpm_ventilateur int, rpm_gpu_ventilateur int,
        est_actif string, temps_total_actif bigint, temperature smallint, nb_core_utilises int,
        nb_threads_utilises int""",
    "intervention": "id_agent bigint not null, id_incident bigint not null, id_ressource bigint",
    "services": """
        id_service bigint not null, code_service string, nom_service string, categorie string,
        famille_service string, statut_service string""",
    "utilisateurs_dynamique": """
        id_utilisateur bigint not null, secteur_activite string, email string, telephone string,
        pays_utilisateur string, date_debut timestamp_ntz, date_fin timestamp_ntz, est_actif string""",
    "utilisateurs_statique": """
        id_utilisateur bigint not null, type_utilisateur string, nom_famille string, prenom string, sexe string,
        date_de_naissance timestamp_ntz, nom_legal string, numero_identification string,
        date_inscription timestamp_ntz""",
    "localisation": """
        id_localisation bigint not null, ville string, code_ville string, departement_province string, pays string,
        continent string, fuseau_horraire string, code_az string, nom_az string""",
    "calendrier": """
        id_date bigint not null, date_complete timestamp_ntz not null, numero_jour int, jour string, numero_mois int,
        mois string, trimestre int, annee int, jour_semaine string, est_weekend string, jour_ferie string,
        numero_semaine_annee int""",
    "heure": """
        id_heure bigint not null, heure_complete string, heure_minute string, heure int, minute int, seconde int,
        periode_journee string, est_heure_ouvrable string""",
    "mode_facturation": """
        id_mode_facturation bigint not null, code_mode_facturation string, unite_mesure string,
        categorie_usage string, methode_paiement string""",
    "ressource": """
        id_ressource bigint not null, nom_ressource string, type_ressource string, statut_ressource string,
        dt_mise_en_route timestamp_ntz, dt_derniere_maintenance timestamp_ntz, dt_fin_service timestamp_ntz,
        ip string, os string, data_center string""",
    "processus": """
        id_processus bigint not null, nom_processus string, type_processus string, chemin string, version string,
        criticite string""",
    "agent": """
        id_agent bigint not null, matricule string, nom_agent string, prenom_agent string, equipe string,
        niveau_support string, sexe string, date_de_naissance timestamp_ntz, email string, telephone string,
        date_entree timestamp_ntz, nb_pause_toilette int""",
    "statut": "id_statut bigint not null, nom_statut string",
}
