"""Identity resolution: link customers that share an email address or phone number."""

from pyspark.sql import DataFrame

from tillmark.functions.columns import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillmark.functions.contacts import normalize_email, normalize_phone
from tillmark.operators.segments import customer_profile
from tillmark.plans.components import component_roots
from tillmark.plans.joins import skew_aware_join
from tillmark.session import stage
from tillmark.sources.tables import Tables

MAX_CUSTOMERS_PER_CONTACT = 20

_CONTACT_KEY = ["kind", "value"]


def resolve_identities(
    customers: DataFrame, max_per_contact: int = MAX_CUSTOMERS_PER_CONTACT
) -> DataFrame:
    """Return each customer's cluster ID (the cluster's lowest customer ID) and cluster size.

    A contact shared by more than ``max_per_contact`` customers is treated as a placeholder entered
    at the till and ignored. Each customer is linked only to the lowest ID sharing the contact,
    which yields the same connected components as linking every pair.
    """
    contacts = _normalize_contacts(customers, "customer_id")
    contact_stats = aggregate_by(
        contacts, _CONTACT_KEY, holders="count(*)", parent="min(customer_id)"
    )
    links = skew_aware_join(
        contacts,
        contact_stats.filter(f"holders BETWEEN 2 AND {max_per_contact:d}"),
        _CONTACT_KEY,
    )
    edges = project(links.filter("customer_id > parent"), "parent", node="customer_id")
    roots = component_roots(edges)
    members = project(
        customers.join(
            project(roots, "parent", customer_id="node"), "customer_id", "left"
        ),
        "customer_id",
        cluster_id="coalesce(parent, customer_id)",
    )
    sizes = aggregate_by(
        project(roots, cluster_id="parent"), ["cluster_id"], linked="count(*)"
    )
    return project(
        skew_aware_join(members, sizes, ["cluster_id"], "left"),
        "customer_id",
        "cluster_id",
        cluster_size="coalesce(linked, 0) + 1",
    )


def build_merged_profile(tables: Tables) -> DataFrame:
    """Build the customer mart per cluster, treating cards of unknown customers as unowned."""
    clusters = stage(resolve_identities(tables.personal_information))
    clustered_cards = tables.cards.join(clusters, "customer_id", "left")
    profile = customer_profile(
        tables.replace(
            cards=project(clustered_cards, "customer_card_id", customer_id="cluster_id")
        )
    )
    return profile.join(clusters, "customer_id").select(
        "cluster_id",
        "cluster_size",
        "customer_average_check",
        "customer_frequency",
        "customer_churn_rate",
        "customer_segment",
        "customer_primary_store",
    )


def repeated_signups(
    signups: DataFrame,
    customers: DataFrame,
    max_per_contact: int = MAX_CUSTOMERS_PER_CONTACT,
) -> DataFrame:
    """Find signup forms that would create duplicate customers, for review before enrolment.

    A form is flagged if it shares an email address or phone number with a customer or with a form
    that has a lower ID. The lowest matching ID of each is returned. Placeholders are ignored.
    """
    form_contacts = _normalize_contacts(signups, "form_id")
    contact_stats = aggregate_by(
        union_by_name([form_contacts, _normalize_contacts(customers, "customer_id")]),
        _CONTACT_KEY,
        holders="count(*)",
        customer_id="min(customer_id)",
        first_form="min(form_id)",
    )
    matches = with_columns(
        skew_aware_join(
            form_contacts,
            contact_stats.filter(f"holders BETWEEN 2 AND {max_per_contact:d}"),
            _CONTACT_KEY,
        ),
        earlier_form="nullif(first_form, form_id)",
    )
    return aggregate_by(
        matches.filter("customer_id IS NOT NULL OR earlier_form IS NOT NULL"),
        ["form_id"],
        customer_id="min(customer_id)",
        earlier_form_id="min(earlier_form)",
        matched_by="IF(count(*) > 1, 'both', min(kind))",
    )


def _normalize_contacts(df: DataFrame, id_column: str) -> DataFrame:
    """Unpivot to one row per ID and normalized, non-empty email address or phone number."""
    email = normalize_email("customer_primary_email")
    phone = normalize_phone("customer_primary_phone")
    unpivot_expr = f"stack(2, 'email', {email}, 'phone', {phone}) AS (kind, value)"
    return project(df, id_column, unpivot_expr).filter("value != ''")
