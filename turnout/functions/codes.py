"""Codes of the scheduling and calling systems, and the definition of a no-show built on them."""

from turnout.functions.expressions import is_one_of

# Mutation types.
MOVE = "Verplaatst"
CANCELLATION = "Geannuleerd"

# Outcomes: fulfilled or called off in time, missed by the patient, dropped by the provider.
SHOW = "J"
ABSENCE = "N"
BY_PROVIDER = "Door Arts"

# Reasons that lie with the patient; every other code is the provider's.
PATIENT_REASONS = ("CS00000002", "CS00000003", "N", "NF", "P", "Q", "Z")
CALLED_OFF_IN_TIME = "P"

# Remarks by which a caller passes on a patient's request.
WANTS_MOVE = "wants_move"
WANTS_CANCEL = "wants_cancel"

REQUIRED_NOTICE_HOURS = 24

IS_MOVE = f"mutation_type <=> '{MOVE}'"
IS_CANCELLATION = f"mutation_type <=> '{CANCELLATION}'"
IS_ABSENCE = f"outcome <=> '{ABSENCE}'"
IN_PERSON = "(contact_type <=> 'F' AND without_patient <=> 0)"
HAS_PATIENT_REASON = is_one_of("reason", PATIENT_REASONS)
IS_REACHED = "reached_status <=> 1"
HAS_WRONG_DETAILS = "(reached_status <=> 3 OR remark <=> 'wrong_contact')"
IS_REQUEST = is_one_of("remark", (WANTS_MOVE, WANTS_CANCEL))
LABEL = f"CASE outcome WHEN '{SHOW}' THEN 0 WHEN '{ABSENCE}' THEN 1 END"


def unused_slot_outcome(notice_hours: str) -> str:
    """Label a slot that was given up, from its ``reason`` and the notice that the clinic had.

    It is an absence only if the patient caused it at short notice. A missing reason counts as the
    patient's; an unknown notice gives the patient the benefit of the doubt.
    """
    return f"""CASE
        WHEN reason = '{CALLED_OFF_IN_TIME}' THEN '{SHOW}'
        WHEN NOT {HAS_PATIENT_REASON} OR {notice_hours} IS NULL THEN '{BY_PROVIDER}'
        WHEN {notice_hours} < {REQUIRED_NOTICE_HOURS} THEN '{ABSENCE}'
        ELSE '{SHOW}'
    END"""
