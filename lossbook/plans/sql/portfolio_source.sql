SELECT policy_id, line_of_business, written_premium::DOUBLE AS written_premium, earned::DOUBLE AS earned_premium,
    incurred::DOUBLE AS incurred_loss, paid::DOUBLE AS paid_loss, reserved::DOUBLE AS case_reserve,
    recovered::DOUBLE AS recovery_amount, claim_count
FROM portfolio
