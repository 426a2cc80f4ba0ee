"""DuckDB SQL equivalents of the retrieval and email queries, using the template stub model."""

from tetralake.plans.documents.sql import WORD_PATTERN

NOTES = """notes AS (
    SELECT customer_name, contact_name, [
        concat('Recent meeting: ', recent_meeting),
        'Support tickets: '
            || coalesce(list_aggregate(support_tickets, 'string_agg', ', '), 'No open tickets'),
        concat('Contact: ', contact_name, ', Account Manager: ', account_manager)] AS pages
    FROM crm_accounts)"""


def render_template_emails_sql(requests: str, max_tokens: int = 2000) -> str:
    """Build SQL that adds account notes, `status` and `email` to the `requests` relation."""
    return rf"""
    SELECT *, if(length(user_instructions) <= 2000, 'OK', 'ERROR') AS status,
           CASE WHEN status = 'OK' AND len(pieces) > {max_tokens} THEN array_to_string(pieces[:{max_tokens}], '')
                WHEN status = 'OK' THEN letter END AS email
    FROM (SELECT *, pages IS NOT NULL AS account_found,
                 coalesce(array_to_string(pages, chr(10)), '') AS context,
                 concat('Dear ', coalesce(regexp_extract_all(contact_name, {WORD_PATTERN})[1], 'Customer'),
                        ',', chr(10), context, chr(10),
                        array_to_string(regexp_extract_all(user_instructions, {WORD_PATTERN})[:12], ' '))
                     AS letter,
                 regexp_extract_all(letter, '[ \t\n\v\f\r]*' || {WORD_PATTERN}) AS pieces
          FROM {requests} LEFT JOIN notes USING (customer_name))"""


SERVED = f"{NOTES}, served AS ({render_template_emails_sql('(SELECT DISTINCT * FROM email_requests)')})"

RETRIEVED_DOCUMENTS = f"""WITH {NOTES}
SELECT request_id, unnest([0, 1, 2]) AS position,
       customer_name || unnest(['_meeting', '_tickets', '_contact']) AS document_id,
       unnest(['meeting_notes', 'support_status', 'contact_info']) AS doc_type,
       unnest(pages) AS page_content
FROM (SELECT DISTINCT * FROM email_requests) JOIN notes USING (customer_name)"""

PROMPTS = rf"""WITH {SERVED}
SELECT request_id, customer_name, account_found, context,
       concat(e'Draft a short, personal follow-up email to the customer below.\n\n',
              e'What we know about the customer:\n', context,
              e'\n\nWhat the sender asks for:\n', user_instructions) AS prompt
FROM served"""

EMAILS = f"""WITH {SERVED}
SELECT request_id, customer_name, status, email,
       if(status = 'OK', NULL, 'RejectedRequest: the instructions are missing or too long') AS error
FROM served"""

EMAILS_AFTER_OUTAGE = f"""WITH {SERVED}
SELECT request_id, if(status = 'OK' AND request_id % 10 != 0, 1, 2) AS attempts, status, email
FROM served"""

RECORDED_SPANS = f"""WITH {SERVED}
SELECT request_id, unnest(['CHAIN', 'RETRIEVER', 'CHAT_MODEL']) AS span_type, trace_id,
       trace_id || unnest(['.0', '.1', '.2']) AS span_id,
       trace_id || unnest([NULL, '.0', '.0']) AS parent_id, requested_ms AS timestamp_ms,
       unnest([status, 'OK', status]) AS span_status,
       unnest([NULL, if(account_found, 3, 0), NULL]) AS num_documents,
       unnest([email, NULL, NULL]) AS email
FROM (SELECT *, 'request-' || request_id AS trace_id FROM served)"""
